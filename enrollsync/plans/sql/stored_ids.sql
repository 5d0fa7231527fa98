-- The three histories as one table.
SELECT 'contacts' AS object_type, CAST(lms_user_id AS VARCHAR) AS record_key, crm_contact_id AS crm_id
    FROM contact_history
UNION ALL SELECT 'courses', CAST(lms_course_id AS VARCHAR), crm_course_id FROM course_history
UNION ALL SELECT 'instances', lms_user_id || ':' || lms_course_id, crm_instance_id FROM instance_history
