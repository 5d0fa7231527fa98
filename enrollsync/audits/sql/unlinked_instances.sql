-- Find the CRM's instances that cannot be linked, because their contact or course has no CRM id.
SELECT *, CASE WHEN crm_contact_id IS NULL AND crm_course_id IS NULL THEN 'both'
    WHEN crm_contact_id IS NULL THEN 'contact' ELSE 'course' END AS missing
FROM merged_instances
WHERE crm_contact_id IS NULL OR crm_course_id IS NULL
