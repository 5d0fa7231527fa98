-- The distinct replies whose key columns name a record, with the existing id of a conflict.
SELECT DISTINCT object_type, ack_ord, status_code, received_at,
    CASE object_type WHEN 'contacts' THEN CAST(lms_user_id AS VARCHAR)
        WHEN 'courses' THEN CAST(lms_course_id AS VARCHAR)
        WHEN 'instances' THEN lms_user_id || ':' || lms_course_id END AS record_key,
    CASE WHEN status_code = 409 AND json_valid(body)
        THEN try_cast(regexp_extract(body ->> '$.message', 'Existing ID: ([0-9]{1,18})$',
            1) AS BIGINT) END AS existing_id
FROM crm_replies
WHERE record_key IS NOT NULL
