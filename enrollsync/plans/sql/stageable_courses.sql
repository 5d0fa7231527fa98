-- Every good due row as a course record, before the last one per course is picked.
SELECT src_ord, polled_at, c.id AS lms_course_id, name AS course_name, code, start_date, description, end_date,
    live_session_datetime, session_time, assignment_due_date, custom_field_7 AS cohort_id,
    course_template_code, course_template_name, 1731045600000 AS trigger_datetime
FROM converted_courses c JOIN resolve_course_templates USING (src_ord)
WHERE due AND reason IS NULL
