-- Find the templates whose labels nearly match, which exact matching lets in as separate options.
WITH labels AS (
    SELECT value, translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label
    FROM (
        SELECT value, label FROM template_catalog WHERE object_type = 'courses'
        UNION ALL SELECT value, label FROM discover_templates
    )
), pieces AS (
    SELECT *, count(*) OVER (PARTITION BY value) AS size
    FROM (SELECT DISTINCT value, unnest([substring(label, i, 3) FOR i IN range(1, length(label) - 1)]) AS piece
        FROM labels)
)
SELECT a.value AS value_a, b.value AS value_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.value < b.value
GROUP BY a.value, b.value, a.size, b.size
HAVING similarity >= CAST(0.8 AS DOUBLE)
