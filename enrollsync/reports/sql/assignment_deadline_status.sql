-- Tell for each staged learner whether the course's assignment was answered in time, late or not yet.
SELECT i.lms_user_id, i.lms_course_id, assignment_due_date, count(DISTINCT a.unit_id) AS assignments,
    count(DISTINCT t.unit_id) AS answered, CAST(floor(epoch_us(min(event_time)) / 1000) AS BIGINT) AS first_answer_ms,
    CASE WHEN first_answer_ms IS NOT NULL THEN if(first_answer_ms <= assignment_due_date, 'on_time', 'late')
        WHEN answered > 0 THEN 'undated'
        ELSE if(assignment_due_date < 1731045600000, 'overdue', 'open') END AS deadline_status
FROM unnamed_instances i
JOIN stage_courses USING (lms_course_id)
JOIN assignment_units a USING (lms_course_id)
LEFT JOIN scan_unit_timeline t ON t.unit_id = a.unit_id AND t.lms_user_id = i.lms_user_id
WHERE role = 'learner' AND assignment_due_date IS NOT NULL
GROUP BY i.lms_user_id, i.lms_course_id, assignment_due_date
