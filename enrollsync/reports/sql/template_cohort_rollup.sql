-- Summarize a run's learner instances by course template and company cohort, with subtotals and a total.
SELECT ['cohort', 'template', NULL, 'all'][grouping(template, cohort) + 1] AS level,
    coalesce(template, '') AS course_template_code, coalesce(cohort, '') AS company_cohort_id,
    count(*) AS instances, count(DISTINCT lms_user_id) AS learners, count(DISTINCT lms_course_id) AS courses,
    count(*) FILTER (completion_status = 'Completed') AS completed,
    count(*) FILTER (assignment_complete = 'Yes') AS submitted,
    CAST(coalesce(sum(total_time_seconds), 0) AS BIGINT) AS total_seconds
FROM (
    SELECT i.*, course_template_code AS template, coalesce(company_cohort_id, '') AS cohort
    FROM unnamed_instances i JOIN stage_courses USING (lms_course_id)
    WHERE role = 'learner'
)
GROUP BY ROLLUP (template, cohort)
