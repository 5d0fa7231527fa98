-- Upsert raw user-detail responses into latest_user_details, and list its enrollments.
SELECT asked_id AS lms_user_id, position, request_ord, doc ->> 'first_name' AS first_name,
    doc ->> 'last_name' AS last_name, doc ->> 'email' AS email, doc ->> 'status' AS status,
    doc ->> 'custom_field_4' AS custom_field_4, id AS lms_course_id, item ->> 'name' AS name, item ->> 'role' AS role,
    item ->> 'completed_on_timestamp' AS completed_on_timestamp, item ->> 'completion_status' AS completion_status,
    item ->> 'completion_percentage' AS completion_percentage, item ->> 'total_time' AS total_time,
    item ->> 'total_time_seconds' AS total_time_seconds, item ->> 'last_accessed_unit_url' AS last_accessed_unit_url
FROM response_elements
WHERE endpoint = 'user_detail' AND array_name = 'courses' AND id IS NOT NULL
