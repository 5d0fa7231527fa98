-- The CRM ids of each staged instructor and of the course that they teach.
SELECT crm_contact_id, crm_course_id, instance_name
FROM instances
JOIN contact_history USING (lms_user_id)
JOIN course_history USING (lms_course_id)
WHERE role = 'instructor'
