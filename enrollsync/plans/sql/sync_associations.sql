-- Link every instance that the CRM knows to its contact and its course, whatever is staged.
SELECT *, printf('{"from":{"id":"%d"},"to":{"id":"%d"},"type":"%s"}', from_id, to_id, edge_type) AS payload
FROM (
    SELECT 'student_class_instance_to_contact' AS edge_type, lms_user_id, lms_course_id,
        crm_contact_id AS from_id, crm_instance_id AS to_id
    FROM instance_history JOIN contact_history USING (lms_user_id)
    UNION ALL
    SELECT 'course_to_student_class_instance', lms_user_id, lms_course_id, crm_course_id, crm_instance_id
    FROM instance_history JOIN course_history USING (lms_course_id)
)
WHERE from_id IS NOT NULL AND to_id IS NOT NULL
