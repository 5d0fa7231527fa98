-- How far a run takes every user, course and enrollment, and why it stops there.
WITH source_rows AS (
    SELECT 'contacts' AS object_type, CAST(id AS VARCHAR) AS record_key, 'user_list' AS source, src_ord, 0 AS position
    FROM user_list
    UNION ALL SELECT 'courses', CAST(id AS VARCHAR), 'course_list', src_ord, 0 FROM course_list
    UNION ALL SELECT 'instances', lms_user_id || ':' || lms_course_id, 'user_details', src_ord, position
    FROM flatten_enrollments
), counted AS (
    SELECT object_type, record_key, count(reason) AS quarantined
    FROM source_rows LEFT JOIN quarantine_records USING (source, src_ord, position)
    WHERE record_key IS NOT NULL
    GROUP BY ALL
), own AS (
    SELECT object_type, record_key, quarantined,
        coalesce(outcome, action, if(quarantined > 0, 'quarantined', 'not_due')) AS fate
    FROM counted
    LEFT JOIN settle_creates USING (object_type, record_key)
    LEFT JOIN staged_actions USING (object_type, record_key)
), ends AS (
    SELECT 'instances' AS object_type, lms_user_id || ':' || lms_course_id AS record_key FROM merged_edges
    UNION ALL SELECT 'contacts', CAST(lms_user_id AS VARCHAR) FROM merged_edges WHERE edge_type LIKE '%contact'
    UNION ALL SELECT 'courses', CAST(lms_course_id AS VARCHAR) FROM merged_edges WHERE edge_type LIKE 'course%'
)
SELECT o.object_type, o.record_key,
    CASE WHEN o.object_type <> 'instances' OR o.fate <> 'not_due' THEN o.fate
        WHEN c.fate IS NULL THEN 'course_unlisted'
        WHEN c.fate IN ('quarantined', 'not_due') THEN 'course_' || c.fate ELSE 'user_not_affected' END AS fate,
    o.quarantined, m.crm_id,
    (SELECT count(*) FROM ends e WHERE e.object_type = o.object_type AND e.record_key = o.record_key) AS links
FROM own o
LEFT JOIN merge_id_history m USING (object_type, record_key)
LEFT JOIN own c ON c.object_type = 'courses' AND c.record_key = split_part(o.record_key, ':', 2)
