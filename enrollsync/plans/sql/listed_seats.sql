-- Every roster entry of every fetched course.
SELECT id AS lms_course_id, u.id AS lms_user_id, polled_at
FROM (SELECT id, polled_at, unnest(users) AS u FROM course_details)
WHERE u.id IS NOT NULL
