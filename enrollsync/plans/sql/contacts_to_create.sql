-- List the staged contacts that have no CRM id.
SELECT * FROM stage_contacts
WHERE lms_user_id NOT IN (SELECT lms_user_id FROM contact_history WHERE crm_contact_id IS NOT NULL)
