-- Each user's detail row that landed last.
SELECT id AS lms_user_id, polled_at, [course.id FOR course IN courses] AS course_ids
FROM user_details
QUALIFY src_ord = max(src_ord) OVER (PARTITION BY id)
