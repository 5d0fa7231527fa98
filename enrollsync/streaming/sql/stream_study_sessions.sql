-- Group each user's arriving timeline events into study sessions. A late event may extend one or join two.
WITH paused AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS pause
    FROM compact_timeline
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
        FROM paused
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'unitprogress_assignment_answered') AS answers
FROM numbered
GROUP BY user_id, session_no
