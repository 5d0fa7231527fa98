-- List the unfinished enrollments without recent activity at the run's start, with the CRM contact to call.
SELECT e.lms_user_id, e.lms_course_id, completion_percent, max(event_time) AS last_active_at,
    (1731045600000000 - epoch_us(max(event_time))) // 86400000000 AS idle_days, crm_contact_id
FROM current_enrollments e
LEFT JOIN contact_history USING (lms_user_id)
LEFT JOIN listed_units u USING (lms_course_id)
LEFT JOIN unit_timeline t ON t.unit_id = u.unit_id AND t.user_id = e.lms_user_id
    AND epoch_us(event_time) <= 1731045600000000
WHERE role = 'learner' AND completion_status = 'incomplete'
GROUP BY e.lms_user_id, e.lms_course_id, completion_percent, crm_contact_id
HAVING last_active_at IS NULL OR epoch_us(last_active_at) < 1731045600000000 - 30 * 86400000000
