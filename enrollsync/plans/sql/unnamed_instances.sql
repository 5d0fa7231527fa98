-- The staged instances without instance_name, for which SQL would have to decode HTML entities.
SELECT e.lms_user_id, e.lms_course_id, firstname, lastname, e.course_name, code, company_cohort_id, completed_on,
    completion_status, completion_percent, email, live_session_datetime, role, session_time, status, total_time,
    total_time_seconds, last_accessed_unit_url, CAST(NULL AS VARCHAR) AS linkedin_badge,
    if(s.lms_user_id IS NULL, 'No', 'Yes') AS assignment_complete
FROM winning_enrollments e
JOIN affected_users USING (lms_user_id)
JOIN stage_courses USING (lms_course_id)
LEFT JOIN assignment_submitters s USING (lms_user_id, lms_course_id)
