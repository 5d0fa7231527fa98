-- Upsert newly assigned CRM ids into the three histories, which all change in one commit.
WITH newest AS (
    SELECT object_type, record_key, arg_max(crm_id, (ack_ord, position)) AS new_id FROM accepted_results GROUP BY ALL
)
SELECT object_type, record_key, coalesce(new_id, s.crm_id) AS crm_id,
    CASE WHEN s.record_key IS NULL THEN 'inserted'
        WHEN new_id IS NOT NULL AND new_id IS DISTINCT FROM s.crm_id THEN 'replaced' ELSE 'kept' END AS change
FROM stored_ids s FULL JOIN newest USING (object_type, record_key)
