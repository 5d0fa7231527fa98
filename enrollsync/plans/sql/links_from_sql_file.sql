-- The links from each staged instructor to the course that they teach.
SELECT 'instructor_to_course' AS edge_type, 'contact' AS from_object, '2-1001' AS to_object,
    crm_contact_id AS from_id, crm_course_id AS to_id,
    '{"from":{"id":"' || from_id || '"},"to":{"id":"' || to_id || '"},"type":"' || edge_type || '"}' AS payload
FROM unnamed_instances
JOIN contact_history USING (lms_user_id)
JOIN course_history USING (lms_course_id)
WHERE role = 'instructor' AND crm_contact_id IS NOT NULL AND crm_course_id IS NOT NULL
