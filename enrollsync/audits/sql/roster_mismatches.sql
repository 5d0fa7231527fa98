-- Find where a course's latest roster and a user's latest list of enrollments disagree.
WITH fetched AS (
    SELECT id AS lms_course_id, max(polled_at) AS polled_at FROM course_details GROUP BY id
), seated AS (
    SELECT lms_course_id, lms_user_id FROM listed_seats JOIN fetched USING (lms_course_id, polled_at)
), enrolled AS (
    SELECT unnest(course_ids) AS lms_course_id, lms_user_id FROM latest_user_details
)
SELECT lms_course_id, lms_user_id, found_in, c.polled_at AS roster_polled_at, u.polled_at AS user_polled_at
FROM (
    SELECT *, 'roster' AS found_in FROM (SELECT * FROM seated EXCEPT SELECT * FROM enrolled)
    UNION ALL SELECT *, 'enrollments' FROM (SELECT * FROM enrolled EXCEPT SELECT * FROM seated)
)
JOIN fetched c USING (lms_course_id)
JOIN latest_user_details u USING (lms_user_id)
