-- Read the timeline's answers to the staged courses' assignments only.
SELECT unit_id, event_type, user_id AS lms_user_id, event_time, polled_at
FROM unit_timeline SEMI JOIN assignment_units USING (unit_id)
WHERE event_type = 'unitprogress_assignment_answered' AND user_id IS NOT NULL
