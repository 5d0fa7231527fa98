-- Rehearse recovery: stop a run midway, restart it, start it once more, and account for the outbox.
SELECT object_type, action, count(*) AS messages, count(*) AS records,
    (SELECT mark FROM high_water_mark) AS mark_after_stop, 1731045600000 AS mark_at_end
FROM (
    SELECT object_type, action FROM staged_actions
    UNION ALL SELECT object_type, 'add_option' FROM publish_template_options
    UNION ALL SELECT object_type, 'retry' FROM answered_creates WHERE existing_id IS NOT NULL
    UNION ALL SELECT 'instances', if(edge_type LIKE '%contact', 'link_contact', 'link_course') FROM merged_edges
)
GROUP BY object_type, action
