-- Per user and course, the whole good element that landed last.
SELECT * FROM flatten_enrollments
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY lms_user_id, lms_course_id ORDER BY src_ord DESC, position DESC) = 1
