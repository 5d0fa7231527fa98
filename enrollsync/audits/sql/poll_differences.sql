-- Derive a feed of added, changed and removed users and courses by comparing consecutive full lists.
WITH cells AS (
    SELECT * FROM list_cells WHERE id IS NOT NULL
        QUALIFY src_ord = max(src_ord) OVER (PARTITION BY source, polled_at, id)
), later AS (
    SELECT source, polled_at, id, column_name, value FROM cells JOIN consecutive_polls USING (source, polled_at)
), earlier AS (
    SELECT p.source, p.polled_at, id, column_name, value
    FROM cells c JOIN consecutive_polls p ON p.source = c.source AND p.previous_poll = c.polled_at
), differing AS (
    SELECT source, polled_at, id, column_name,
        CASE WHEN e.id IS NULL THEN 'added' WHEN l.id IS NULL THEN 'removed' ELSE 'changed' END AS change
    FROM later l FULL JOIN earlier e USING (source, polled_at, id, column_name)
    WHERE e.id IS NULL OR l.id IS NULL OR l.value IS DISTINCT FROM e.value
)
SELECT source, polled_at, id, change,
    if(change = 'changed', string_agg(column_name, ',' ORDER BY column_name), '') AS changed_fields
FROM differing
GROUP BY source, polled_at, id, change
