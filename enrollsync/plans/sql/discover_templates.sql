-- Walks the candidates one by one, carrying the codes and labels known so far.
WITH RECURSIVE candidates AS (
    SELECT template_code, label, min(src_ord) AS src_ord, row_number() OVER (ORDER BY min(src_ord)) AS turn
    FROM split_course_codes JOIN select_due_courses USING (src_ord)
    WHERE due AND is_template AND label IS NOT NULL
    GROUP BY template_code, label
), walk AS (
    SELECT CAST(0 AS BIGINT) AS turn, false AS added, coalesce(list(value), []) AS codes,
        coalesce(list(label), []) AS labels
    FROM template_catalog
    WHERE object_type = 'courses'
    UNION ALL
    SELECT turn, is_new, if(is_new, list_append(codes, template_code), codes),
        if(is_new, list_append(labels, label), labels)
    FROM (
        SELECT c.*, codes, labels, NOT (list_contains(codes, template_code) OR list_contains(labels, label)) AS is_new
        FROM walk w JOIN candidates c ON c.turn = w.turn + 1
    )
)
SELECT template_code AS value, label, src_ord AS added_ord FROM candidates JOIN walk USING (turn) WHERE added
