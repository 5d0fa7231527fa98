-- Split the changed users into CRM creates and updates by the id history, and write their payloads.
SELECT lms_user_id, if(crm_contact_id IS NULL, 'create', 'update') AS action, crm_contact_id AS crm_id,
    concat('{', '"id":' || crm_contact_id || ',', '"properties":', to_json(c), '}') AS payload
FROM stage_contacts c LEFT JOIN contact_history USING (lms_user_id)
