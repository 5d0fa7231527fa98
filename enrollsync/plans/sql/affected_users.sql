-- Find the users whose enrollments the next run must refresh: changed, or on a staged course's roster.
WITH seated AS (
    SELECT lms_user_id, count(DISTINCT lms_course_id) AS n
    FROM listed_seats SEMI JOIN stage_courses USING (lms_course_id)
    GROUP BY ALL
)
SELECT lms_user_id, c.lms_user_id IS NOT NULL AS changed, coalesce(n, 0) AS staged_courses
FROM stage_contacts c FULL JOIN seated USING (lms_user_id)
