-- Find the learners and instructors who are booked into two live sessions at nearly the same time.
SELECT lms_user_id, a.lms_course_id AS first_course_id, b.lms_course_id AS second_course_id,
    a.live_session_datetime AS first_session_ms, b.live_session_datetime - a.live_session_datetime AS gap_ms
FROM unnamed_instances a JOIN unnamed_instances b USING (lms_user_id)
WHERE gap_ms < 3600000 AND (a.live_session_datetime, a.lms_course_id) < (b.live_session_datetime, b.lms_course_id)
