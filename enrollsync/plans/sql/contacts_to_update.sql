-- List the staged contacts that the history knows, with their CRM id.
SELECT * FROM stage_contacts JOIN contact_history USING (lms_user_id)
