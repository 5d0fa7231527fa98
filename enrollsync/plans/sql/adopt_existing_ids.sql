-- The verdict on each id that a conflict named, and the links that exist only once the adopted ones are kept.
WITH claims AS (
    SELECT object_type, record_key, arg_max(existing_id, ack_ord) AS crm_id, max(ack_ord) AS claimed_at,
        bool_or(m.crm_id IS NOT NULL) AS known
    FROM staged_actions
    JOIN own_replies USING (object_type, record_key)
    LEFT JOIN merge_id_history m USING (object_type, record_key)
    WHERE action = 'create' AND existing_id IS NOT NULL
    GROUP BY ALL
), verdicts AS (
    SELECT object_type,
        CASE WHEN known THEN 'known'
            WHEN EXISTS (FROM merge_id_history m WHERE m.object_type = c.object_type AND m.crm_id = c.crm_id)
                OR EXISTS (FROM claims o WHERE o.object_type = c.object_type AND o.crm_id = c.crm_id
                    AND o.claimed_at < c.claimed_at AND NOT o.known) THEN 'taken'
            ELSE 'adopted' END AS action,
        record_key, crm_id
    FROM claims c
), ids AS (
    SELECT object_type, record_key, crm_id, false AS adopted FROM merge_id_history WHERE crm_id IS NOT NULL
    UNION ALL SELECT object_type, record_key, crm_id, true FROM verdicts WHERE action = 'adopted'
), wanted_ends AS (
    SELECT record_key, crm_id, adopted, unnest(['contacts', 'courses']) AS origin,
        unnest(split(record_key, ':')) AS origin_key, unnest(['link_contact', 'link_course']) AS action,
        unnest(['student_class_instance_to_contact', 'course_to_student_class_instance']) AS edge_type
    FROM ids WHERE object_type = 'instances'
)
SELECT *, CAST(NULL AS VARCHAR) AS payload FROM verdicts
UNION ALL
SELECT 'instances', action, i.record_key, i.crm_id,
    printf('{"from":{"id":"%d"},"to":{"id":"%d"},"type":"%s"}', o.crm_id, i.crm_id, edge_type)
FROM wanted_ends i JOIN ids o ON o.object_type = origin AND o.record_key = origin_key
WHERE i.adopted OR o.adopted
