-- Log an event whenever an enrollment first appears or its progress changes, for the CRM's follow-ups.
WITH sightings AS (
    SELECT * FROM flatten_enrollments
    WHERE reason IS NULL
    QUALIFY position = max(position) OVER (PARTITION BY src_ord, lms_course_id)
), compared AS (
    SELECT *, row_number() OVER in_order = 1 AS is_first,
        lag(completion_status) OVER in_order AS previous_status,
            lag(completion_percent) OVER in_order AS previous_percent
    FROM sightings
    WINDOW in_order AS (PARTITION BY lms_user_id, lms_course_id ORDER BY src_ord)
)
SELECT lms_user_id, lms_course_id, src_ord, polled_at,
    CASE WHEN is_first THEN 'first_seen'
        WHEN completion_status = 'Completed' AND previous_status IS DISTINCT FROM 'Completed' THEN 'completed'
        WHEN completion_percent < previous_percent THEN 'regressed' ELSE 'updated' END AS change,
    completion_status, completion_percent, previous_status, previous_percent
FROM compared
WHERE is_first OR completion_status IS DISTINCT FROM previous_status OR completion_percent IS DISTINCT
    FROM previous_percent
