-- Pair the CRM id of every instance in the history with that of its course.
SELECT crm_course_id, crm_instance_id FROM instance_history JOIN course_history USING (lms_course_id)
