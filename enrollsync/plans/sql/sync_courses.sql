-- Split the due courses into CRM creates and updates by the id history, and write their payloads.
SELECT lms_course_id, if(crm_course_id IS NULL, 'create', 'update') AS action, crm_course_id AS crm_id,
    concat('{', '"id":' || crm_course_id || ',', '"properties":', to_json(c), '}') AS payload
FROM stage_courses c LEFT JOIN course_history USING (lms_course_id)
