-- Report the CRM ids that were handed to more than one record, and which record keeps each.
WITH claims AS (
    SELECT object_type, crm_id, record_key, bool_or(ack_ord IS NULL) AS stored, min(ack_ord) AS first_ack_ord
    FROM (SELECT * FROM stored_ids UNION ALL BY NAME SELECT * FROM harvest_crm_ids)
    WHERE crm_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    stored OR (object_type, crm_id, record_key)
        IN (SELECT (object_type, crm_id, record_key) FROM accepted_results) AS owner,
    count(*) OVER (PARTITION BY object_type, crm_id) AS claimants
FROM claims
QUALIFY claimants > 1
