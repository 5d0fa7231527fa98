-- The links over the histories after the merge.
SELECT * FROM (
    SELECT unnest(['student_class_instance_to_contact', 'course_to_student_class_instance']) AS edge_type,
        lms_user_id, lms_course_id, unnest([crm_contact_id, crm_course_id]) AS from_id, crm_instance_id AS to_id
    FROM merged_instances
)
WHERE from_id IS NOT NULL
