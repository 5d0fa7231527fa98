-- Pair the CRM id of every instance in the history with that of its contact.
SELECT crm_contact_id, crm_instance_id FROM instance_history JOIN contact_history USING (lms_user_id)
