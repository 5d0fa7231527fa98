-- Reconcile the whole LMS with the CRM: records that never arrived, and CRM records whose source is gone.
WITH users AS (
    SELECT DISTINCT id, course_ids FROM user_list u LEFT JOIN latest_user_details ON lms_user_id = id
    WHERE u.polled_at = (SELECT max(polled_at) FROM user_list) AND id IS NOT NULL
), lms AS (
    SELECT 'contacts' AS object_type, CAST(id AS VARCHAR) AS record_key FROM users
    UNION SELECT 'courses', CAST(id AS VARCHAR) FROM course_list
        WHERE polled_at = (SELECT max(polled_at) FROM course_list)
    UNION SELECT 'instances', id || ':' || unnest(course_ids) FROM users
), crm AS (
    SELECT * FROM merge_id_history
    WHERE crm_id IS NOT NULL AND NOT (object_type = 'instances'
        AND split_part(record_key, ':', 1) IN (SELECT CAST(id AS VARCHAR) FROM users WHERE course_ids IS NULL))
)
SELECT object_type, record_key, if(crm_id IS NULL, 'missing_in_crm', 'gone_from_lms') AS finding, crm_id
FROM lms FULL JOIN crm USING (object_type, record_key)
WHERE (lms.record_key IS NULL) <> (crm.record_key IS NULL)
