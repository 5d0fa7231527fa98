-- Keep the id histories up to date as CRM replies arrive, late and repeated ones included.
SELECT object_type, record_key, m.crm_id, max(ack_ord) AS last_ack_ord, count(ack_ord) AS accepted_results
FROM merge_id_history m LEFT JOIN accepted_results USING (object_type, record_key)
GROUP BY ALL
