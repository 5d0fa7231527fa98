-- Run the sync once for each newly landed poll, carrying mark, catalog and id histories forward.
WITH RECURSIVE runs AS (
    SELECT run_start, row_number() OVER (ORDER BY run_start) AS run_no,
        coalesce(epoch_ms(lag(run_start) OVER (ORDER BY run_start)), (SELECT mark FROM high_water_mark)) AS mark
    FROM (SELECT polled_at AS run_start FROM user_list UNION SELECT polled_at FROM course_list)
), users AS (
    SELECT DISTINCT run_start, id AS lms_user_id FROM stamped_users JOIN runs ON polled_at = run_start
    WHERE id IS NOT NULL AND updated_ms > mark
), courses AS (
    SELECT DISTINCT run_start, id AS lms_course_id FROM converted_courses JOIN runs ON polled_at = run_start
    WHERE reason IS NULL AND (decision = 'custom_fields' OR updated_ms > mark)
), affected AS (
    SELECT * FROM users
    UNION SELECT run_start, lms_user_id FROM listed_seats JOIN courses USING (lms_course_id)
        WHERE polled_at <= run_start
), staged AS (
    SELECT run_start, 'contacts' AS object_type, CAST(lms_user_id AS VARCHAR) AS record_key FROM users
    UNION SELECT run_start, 'courses', CAST(lms_course_id AS VARCHAR) FROM courses
    UNION SELECT run_start, 'instances', lms_user_id || ':' || lms_course_id
        FROM flatten_enrollments JOIN courses USING (lms_course_id) JOIN affected USING (run_start, lms_user_id)
        WHERE reason IS NULL AND polled_at <= run_start
), results AS (
    SELECT h.*, run_start,
        first(record_key) OVER (PARTITION BY run_start, object_type, crm_id ORDER BY ack_ord, position) AS first_key
    FROM harvest_crm_ids h JOIN runs ON received_at < run_start
), newest AS (
    SELECT run_start, object_type, record_key, arg_max(crm_id, (ack_ord, position)) AS new_id
    FROM results r
    WHERE coalesce(
        (SELECT bool_or(s.record_key = r.record_key) FROM stored_ids s
            WHERE s.object_type = r.object_type AND s.crm_id = r.crm_id),
        first_key = record_key)
    GROUP BY ALL
), known AS (
    SELECT run_start, object_type, record_key, coalesce(new_id, s.crm_id) AS crm_id,
        row_number() OVER (PARTITION BY object_type, record_key ORDER BY run_start) AS turn,
        (SELECT max(received_at) FROM own_replies o
            WHERE o.object_type = g.object_type AND o.record_key = g.record_key
                AND received_at < g.run_start) AS answered_at
    FROM staged g
    LEFT JOIN newest USING (run_start, object_type, record_key)
    LEFT JOIN stored_ids s USING (object_type, record_key)
), walk AS (
    SELECT *, CASE WHEN crm_id IS NULL THEN run_start END AS created_at FROM known WHERE turn = 1
    UNION ALL
    SELECT k.*, CASE WHEN k.crm_id IS NULL AND (w.created_at IS NULL OR k.answered_at >= w.created_at)
        THEN k.run_start ELSE w.created_at END
    FROM walk w JOIN known k ON k.object_type = w.object_type AND k.record_key = w.record_key AND k.turn = w.turn + 1
)
SELECT run_start, object_type, record_key,
    CASE WHEN crm_id IS NOT NULL THEN 'update' WHEN created_at = run_start THEN 'create' ELSE 'held' END AS action,
        crm_id
FROM walk
