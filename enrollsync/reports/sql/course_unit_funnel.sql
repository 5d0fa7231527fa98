-- Show how far each course's roster gets through its units, and where users drop out.
WITH steps AS (
    SELECT lms_course_id, unit_id,
        CAST(row_number() OVER (PARTITION BY lms_course_id ORDER BY place, unit_id) AS INTEGER) AS step
    FROM listed_units
), progress AS (
    SELECT lms_course_id, step, unit_id, lms_user_id, v.unit_id IS NOT NULL AS seen,
        bool_and(v.unit_id IS NOT NULL) OVER (PARTITION BY lms_course_id, lms_user_id ORDER BY step) AS seen_all
    FROM steps
    LEFT JOIN (SELECT DISTINCT lms_course_id, lms_user_id FROM listed_seats) USING (lms_course_id)
    LEFT JOIN (SELECT DISTINCT unit_id, user_id AS lms_user_id FROM unit_timeline) v USING (unit_id, lms_user_id)
)
SELECT lms_course_id, step, unit_id, count(lms_user_id) AS roster_size, count(*) FILTER (seen) AS visited,
    count(*) FILTER (seen_all) AS visited_all_so_far
FROM progress
GROUP BY ALL
