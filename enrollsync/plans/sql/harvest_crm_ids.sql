-- Extract the ids that the CRM assigned from its batch and single-record replies.
WITH bodies AS (
    SELECT DISTINCT ack_ord, object_type, received_at, CASE WHEN json_valid(body) THEN body END AS doc
    FROM crm_replies
    WHERE status_code BETWEEN 200 AND 299
), results AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT *, if(json_type(doc, '$.results') = 'ARRAY', json_extract(doc, '$.results[*]'), [json(doc)]) AS items
        FROM bodies
    )
), converted AS (
    SELECT ack_ord, object_type, received_at, place,
        [CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END
            FOR t IN json_extract_string(item,
                ['$.id', '$.properties.lms_user_id', '$.properties.lms_course_id'])] AS ids
    FROM results
)
SELECT ack_ord, CAST(place - 1 AS INTEGER) AS position, object_type,
    CASE object_type WHEN 'contacts' THEN CAST(ids[2] AS VARCHAR) WHEN 'courses' THEN CAST(ids[3] AS VARCHAR)
        WHEN 'instances' THEN ids[2] || ':' || ids[3] END AS record_key,
    ids[1] AS crm_id, received_at
FROM converted
WHERE record_key IS NOT NULL AND crm_id IS NOT NULL
