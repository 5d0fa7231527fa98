-- Flatten all user details into typed enrollments, the last write for each user and course.
SELECT lms_user_id, lms_course_id, src_ord, company_cohort_id, course_name, role, completion_status, completed_on,
    completion_percent, total_time_seconds
FROM winning_enrollments
