-- Find the enrollments with a completion or activity after the mark that the next run leaves out.
WITH activity AS (
    SELECT user_id AS lms_user_id, lms_course_id, count(DISTINCT (unit_id, event_type, event_time)) AS events
    FROM unit_timeline JOIN listed_units USING (unit_id)
    WHERE epoch_us(event_time) > 1000 * (SELECT mark FROM high_water_mark)
    GROUP BY ALL
)
SELECT lms_user_id, lms_course_id,
    if(lms_course_id IN (SELECT lms_course_id FROM stage_courses), 'user_not_affected', 'course_not_staged') AS reason,
    coalesce(completed_on > (SELECT mark FROM high_water_mark), false) AS newly_completed,
    coalesce(events, 0) AS new_events, crm_instance_id
FROM current_enrollments
ANTI JOIN unnamed_instances USING (lms_user_id, lms_course_id)
LEFT JOIN activity USING (lms_user_id, lms_course_id)
LEFT JOIN instance_history USING (lms_user_id, lms_course_id)
WHERE completed_on > (SELECT mark FROM high_water_mark) OR events > 0
