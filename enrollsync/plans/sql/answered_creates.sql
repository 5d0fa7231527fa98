-- Each create of the run with what its own replies said.
SELECT object_type, record_key, count(ack_ord) AS replies, arg_max(status_code, ack_ord) AS last_status,
    arg_max(existing_id, ack_ord) FILTER (existing_id IS NOT NULL) AS existing_id
FROM staged_actions LEFT JOIN own_replies USING (object_type, record_key)
WHERE action = 'create'
GROUP BY ALL
