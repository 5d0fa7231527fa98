-- The distinct units of every fetched course.
SELECT id AS lms_course_id, u.id AS unit_id, min(place) AS place,
    min(polled_at) FILTER (u.type = 'Assignment') AS assignment_since
FROM (SELECT id, polled_at, unnest(units) AS u, generate_subscripts(units, 1) AS place FROM course_details)
WHERE u.id IS NOT NULL
GROUP BY ALL
