-- Finish run if need be, then do the next scheduled run from the state that it saved.
WITH users AS (
    SELECT DISTINCT id FROM stamped_users WHERE id IS NOT NULL AND updated_ms > 1731045600000
), courses AS (
    SELECT DISTINCT id FROM converted_courses
    WHERE reason IS NULL AND (decision = 'custom_fields' OR updated_ms > 1731045600000)
), affected AS (
    SELECT id FROM users UNION SELECT lms_user_id FROM listed_seats WHERE lms_course_id IN (SELECT id FROM courses)
)
SELECT object_type, record_key, if(crm_id IS NULL, 'create', 'update') AS action, crm_id
FROM (
    SELECT 'contacts' AS object_type, CAST(id AS VARCHAR) AS record_key FROM users
    UNION ALL SELECT 'courses', CAST(id AS VARCHAR) FROM courses
    UNION ALL SELECT 'instances', lms_user_id || ':' || lms_course_id FROM current_enrollments
        WHERE lms_user_id IN (SELECT id FROM affected) AND lms_course_id IN (SELECT id FROM courses)
) LEFT JOIN merge_id_history USING (object_type, record_key)
