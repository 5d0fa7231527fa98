-- Follow each weekly intake of learners, and count how many are still active in later weeks.
WITH weeks AS (
    SELECT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week,
        CAST(date_trunc('week', min(event_date) OVER (PARTITION BY user_id)) AS DATE) AS cohort_week
    FROM compact_timeline
), active AS (
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, count(DISTINCT user_id) AS active_users
    FROM weeks
    GROUP BY ALL
)
SELECT a.*, z.active_users AS cohort_size, a.active_users / z.active_users AS retention
FROM active a JOIN active z ON z.cohort_week = a.cohort_week AND z.week_no = 0
