-- List the staged courses that have no CRM id.
SELECT * FROM stage_courses
WHERE lms_course_id NOT IN (SELECT lms_course_id FROM course_history WHERE crm_course_id IS NOT NULL)
