-- Stage the due courses with their dates, live session and template.
SELECT * EXCLUDE (src_ord, polled_at) FROM stageable_courses
QUALIFY src_ord = max(src_ord) OVER (PARTITION BY lms_course_id)
