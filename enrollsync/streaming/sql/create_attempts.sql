-- Every create attempt of the standing sync and how it was closed, without its payload.
WITH RECURSIVE polls AS (
    SELECT polled_at AS run_start FROM user_list UNION SELECT polled_at FROM course_list
), runs AS (
    SELECT run_start, row_number() OVER (ORDER BY run_start) AS turn
    FROM (
        FROM polls
        UNION ALL
        SELECT greatest(max(run_start), (SELECT max(received_at) FROM crm_replies)) + INTERVAL 1 SECOND FROM polls)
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
), steps AS MATERIALIZED (
    SELECT object_type, record_key, run_start, turn, action IS NOT NULL AS staged, coalesce(new_id, s.crm_id) AS own_id
    FROM (SELECT DISTINCT object_type, record_key FROM sync_stream) JOIN runs ON true
    LEFT JOIN sync_stream USING (run_start, object_type, record_key)
    LEFT JOIN newest USING (run_start, object_type, record_key)
    LEFT JOIN stored_ids s USING (object_type, record_key)
), last_replies AS MATERIALIZED (
    SELECT object_type, record_key, sent.run_start AS sent_at, judged.run_start AS judged_at,
        arg_max({'ack_ord': ack_ord, 'status': status_code, 'existing_id': existing_id}, ack_ord) AS reply
    FROM own_replies JOIN runs sent ON sent.run_start <= received_at JOIN runs judged ON received_at < judged.run_start
    GROUP BY ALL
), walk AS (
    SELECT DISTINCT object_type, record_key, CAST(0 AS BIGINT) AS turn, CAST(NULL AS TIMESTAMPTZ) AS run_start,
        0 AS attempt, CAST(NULL AS TIMESTAMPTZ) AS sent_at, CAST(NULL AS VARCHAR) AS outcome,
        CAST(NULL AS BIGINT) AS ack_ord, CAST(NULL AS BIGINT) AS crm_id,
        false AS conflicted, 0 AS tries, CAST(NULL AS TIMESTAMPTZ) AS open_since
    FROM steps
    UNION ALL
    SELECT object_type, record_key, turn, run_start, tries, open_since, verdict, reply.ack_ord,
        coalesce(own_id, reply.existing_id), blocked, tries + CAST(opens AS INTEGER),
        CASE WHEN opens THEN run_start WHEN verdict IS NULL THEN open_since END
    FROM (
        SELECT s.*, w.tries, w.open_since, reply,
            CASE WHEN w.open_since IS NULL THEN NULL WHEN own_id IS NOT NULL THEN 'created'
                WHEN reply.existing_id IS NOT NULL THEN 'conflict'
                WHEN reply.status // 100 = 4 AND reply.status <> 429 THEN 'refused'
                WHEN reply IS NOT NULL THEN 'failed'
                WHEN s.run_start >= w.open_since + INTERVAL 48 HOUR THEN 'expired' END AS verdict,
            w.conflicted OR verdict IS NOT DISTINCT FROM 'conflict' AS blocked,
            own_id IS NULL AND NOT blocked
                AND if(verdict IS NULL, staged AND w.open_since IS NULL, staged OR verdict <> 'refused') AS opens
        FROM walk w
        JOIN steps s ON s.object_type = w.object_type AND s.record_key = w.record_key AND s.turn = w.turn + 1
        LEFT JOIN last_replies r ON r.object_type = w.object_type AND r.record_key = w.record_key
            AND r.sent_at = w.open_since AND r.judged_at = s.run_start)
)
SELECT object_type, record_key, attempt, sent_at, outcome, run_start AS closed_at, ack_ord, crm_id
FROM walk WHERE outcome IS NOT NULL
UNION ALL
SELECT object_type, record_key, tries, open_since, 'open', NULL, NULL, NULL
FROM walk WHERE open_since IS NOT NULL AND turn = (SELECT max(turn) FROM runs)
