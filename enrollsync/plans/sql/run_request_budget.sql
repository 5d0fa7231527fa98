-- Work out how many LMS requests the next run needs, and whether their pauses fit between two runs.
WITH needed AS (
    SELECT (SELECT count(*) FROM stage_courses) AS course_requests,
        (SELECT count(*) FROM assignment_units) AS timeline_requests,
        (SELECT count(*) FROM affected_users) AS user_requests
)
SELECT *, course_requests + timeline_requests + user_requests + 2 AS total_requests,
    360 * (total_requests - 2) AS pause_ms, pause_ms <= 900000 AS fits_interval
FROM needed
