-- Keep each user's assignment status per course current from arriving timeline events.
WITH tasks AS (
    SELECT lms_course_id, unit_id, count(*) OVER (PARTITION BY lms_course_id) AS assignments
    FROM listed_units
    WHERE assignment_since IS NOT NULL
), handed_in AS (
    SELECT DISTINCT unit_id, user_id, event_time FROM unit_timeline
    WHERE event_type = 'unitprogress_assignment_answered' AND user_id IS NOT NULL
)
SELECT lms_course_id, user_id AS lms_user_id, count(*) AS answers, count(DISTINCT unit_id) AS units_answered,
    count(DISTINCT unit_id) = any_value(assignments) AS all_answered,
    min(event_time) AS first_answer_at, max(event_time) AS last_answer_at
FROM handed_in JOIN tasks USING (unit_id)
GROUP BY lms_course_id, user_id
