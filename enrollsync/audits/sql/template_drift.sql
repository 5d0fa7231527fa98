-- Compare the CRM's template lists for courses and instances with each other, and with the codes in use.
WITH used AS (
    SELECT template_code, count(*) FILTER (is_template) AS templates, count(*) FILTER (NOT is_template) AS others
    FROM latest_course_codes
    GROUP BY ALL
)
SELECT template_code, course_label, instance_label,
    coalesce(templates, 0) AS template_courses, coalesce(others, 0) AS other_courses,
    CASE WHEN course_label IS NULL THEN if(instance_label IS NULL, 'unlisted', 'instances_only')
        WHEN instance_label IS NULL THEN 'courses_only'
        ELSE if(course_label = instance_label, 'in_step', 'label_differs') END AS state
FROM used
FULL JOIN (SELECT value AS template_code, label AS course_label FROM template_catalog WHERE object_type = 'courses')
    USING (template_code)
FULL JOIN (SELECT value AS template_code, label AS instance_label FROM template_catalog WHERE object_type = 'instances')
    USING (template_code)
