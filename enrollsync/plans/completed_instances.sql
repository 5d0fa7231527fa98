-- Completed enrollments that the CRM knows, as an example of a file for payloads_from_sql_file.
SELECT lms_user_id, lms_course_id, crm_instance_id, completed_on, company_cohort_id, assignment_complete
FROM instances
JOIN instance_history USING (lms_user_id, lms_course_id)
WHERE completion_status = 'Completed';
