-- Every row of the course list, converted, with the reason why it could not be staged if it were due.
WITH dates AS (
    SELECT src_ord, bool_and(valid) AS dates_valid,
        max(epoch_ms) FILTER (field = 'custom_field_3') AS start_date,
        max(epoch_ms) FILTER (field = 'custom_field_4') AS end_date,
        max(epoch_ms) FILTER (field = 'custom_field_6') AS assignment_due_date
    FROM normalize_timestamps
    GROUP BY src_ord
)
SELECT c.*, updated_ms, decision, due, start_date, end_date, assignment_due_date, live_session_datetime, session_time,
    CASE WHEN decision = 'bad_stamp' THEN 'bad_stamp' WHEN c.id IS NULL THEN 'null_id'
        WHEN code IS NULL THEN 'null_code' WHEN is_template AND name IS NULL THEN 'null_name'
        WHEN NOT s.valid THEN 'bad_session' WHEN NOT dates_valid THEN 'bad_date' END AS reason
FROM course_list c
JOIN select_due_courses USING (src_ord)
JOIN split_course_codes USING (src_ord)
JOIN localize_sessions s USING (src_ord)
JOIN dates USING (src_ord)
