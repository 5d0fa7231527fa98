-- What the run does with each record that it stages.
SELECT object_type, record_key, if(crm_id IS NULL, 'create', 'update') AS action, crm_id
FROM (
    SELECT 'contacts' AS object_type, CAST(lms_user_id AS VARCHAR) AS record_key FROM stage_contacts
    UNION ALL SELECT 'courses', CAST(lms_course_id AS VARCHAR) FROM stage_courses
    UNION ALL SELECT 'instances', lms_user_id || ':' || lms_course_id FROM unnamed_instances
) LEFT JOIN stored_ids USING (object_type, record_key)
