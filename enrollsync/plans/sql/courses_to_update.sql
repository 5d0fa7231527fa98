-- List the staged courses that the history knows, with their CRM id.
SELECT * FROM stage_courses JOIN course_history USING (lms_course_id)
