-- Give each due course its template from the catalog as it stood when that course was reached.
WITH known AS (
    SELECT value, label, 0 AS tier, opt_ord AS place FROM template_catalog WHERE object_type = 'courses'
    UNION ALL
    SELECT value, label, 1, added_ord FROM discover_templates
), looked_up AS (
    SELECT c.*, d.id,
        EXISTS (SELECT 1 FROM known k WHERE k.value = c.template_code AND (tier = 0 OR place < c.src_ord)) AS has_code,
        (SELECT arg_max(k.value, (tier, place)) FROM known k
            WHERE k.label = c.label AND (tier = 0 OR place < c.src_ord)) AS by_label
    FROM split_course_codes c JOIN select_due_courses d USING (src_ord)
    WHERE due AND (NOT is_template OR is_template AND label IS NOT NULL)
)
SELECT src_ord, id,
    CASE WHEN has_code THEN 'known_code' WHEN NOT is_template THEN 'unknown_code'
        WHEN by_label IS NOT NULL THEN 'known_label' ELSE 'added' END AS outcome,
    CASE WHEN outcome = 'known_label' THEN by_label ELSE template_code END AS course_template_code,
    CASE WHEN outcome <> 'unknown_code' THEN course_template_code END AS course_template_name
FROM looked_up
