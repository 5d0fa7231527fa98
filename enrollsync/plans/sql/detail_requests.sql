-- List the detail requests that the next run needs: staged courses, their assignments and affected users.
SELECT 'course_detail' AS endpoint, '/api/v1/courses/id:' || lms_course_id AS path,
    (SELECT max(polled_at) FROM course_details WHERE id = lms_course_id) AS last_polled_at
FROM stage_courses
UNION
SELECT 'timeline', '/api/v1/gettimeline/event_type:unitprogress_assignment_answered,unit_id:' || unit_id,
    (SELECT max(polled_at) FROM unit_timeline t
        WHERE t.unit_id = a.unit_id AND event_type = 'unitprogress_assignment_answered')
FROM assignment_units a
UNION
SELECT 'user_detail', '/api/v1/users/id:' || lms_user_id,
    (SELECT max(polled_at) FROM user_details WHERE id = lms_user_id)
FROM affected_users
