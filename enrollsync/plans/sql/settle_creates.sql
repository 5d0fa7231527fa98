-- Account for every create of a run: created, already there, refused for good, or to be sent again.
SELECT object_type, record_key,
    CASE WHEN m.crm_id IS NOT NULL THEN 'created' WHEN existing_id IS NOT NULL THEN 'conflict'
        WHEN last_status // 100 = 4 AND last_status <> 429 THEN 'refused' ELSE 'resend' END AS outcome,
    coalesce(m.crm_id, existing_id) AS crm_id, replies AS own_replies, last_status
FROM answered_creates LEFT JOIN merge_id_history m USING (object_type, record_key)
