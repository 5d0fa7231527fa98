-- The results whose id is stored under their own key, or is stored nowhere and was first given to their key.
SELECT * EXCLUDE (first_key)
FROM (
    SELECT *, first(record_key) OVER (PARTITION BY object_type, crm_id ORDER BY ack_ord, position) AS first_key
    FROM harvest_crm_ids
) r
WHERE coalesce(
    (SELECT bool_or(s.record_key = r.record_key) FROM stored_ids s
        WHERE s.object_type = r.object_type AND s.crm_id = r.crm_id),
    first_key = record_key)
