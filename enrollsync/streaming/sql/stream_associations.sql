-- Put each new link in the outbox as soon as both its ends have CRM ids, whichever reply comes first.
WITH arrivals AS (
    SELECT object_type, record_key, min(received_at) AS arrived_at
    FROM merge_id_history JOIN harvest_crm_ids USING (object_type, record_key, crm_id)
    WHERE change <> 'kept'
    GROUP BY ALL
)
SELECT edge_type, lms_user_id, lms_course_id, from_id, to_id,
    printf('{"from":{"id":"%d"},"to":{"id":"%d"},"type":"%s"}', from_id, to_id, edge_type) AS payload,
    greatest(i.arrived_at, o.arrived_at) AS ready_at
FROM association_changes
LEFT JOIN arrivals i ON i.object_type = 'instances' AND i.record_key = lms_user_id || ':' || lms_course_id
LEFT JOIN arrivals o ON o.object_type = if(edge_type LIKE '%contact', 'contacts', 'courses')
    AND o.record_key = CAST(if(edge_type LIKE '%contact', lms_user_id, lms_course_id) AS VARCHAR)
WHERE change = 'add'
