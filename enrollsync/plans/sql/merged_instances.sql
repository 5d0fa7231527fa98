-- Each instance that has a CRM id after the merge, with the ids of its contact and its course.
SELECT CAST(split_part(i.record_key, ':', 1) AS BIGINT) AS lms_user_id,
    CAST(split_part(i.record_key, ':', 2) AS BIGINT) AS lms_course_id,
    i.crm_id AS crm_instance_id, u.crm_id AS crm_contact_id, c.crm_id AS crm_course_id
FROM merge_id_history i
LEFT JOIN merge_id_history u ON u.object_type = 'contacts' AND u.record_key = split_part(i.record_key, ':', 1)
LEFT JOIN merge_id_history c ON c.object_type = 'courses' AND c.record_key = split_part(i.record_key, ':', 2)
WHERE i.object_type = 'instances' AND i.crm_id IS NOT NULL
