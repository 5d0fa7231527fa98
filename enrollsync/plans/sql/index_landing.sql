-- How many entries the index holds of each table, and under how many keys.
SELECT 'user_details' AS indexed, count(*) AS entries, count(DISTINCT id) AS keys FROM user_details
UNION ALL SELECT 'course_details', count(*), count(DISTINCT id) FROM course_details
UNION ALL SELECT 'answer_bitmaps', count(DISTINCT (unit_id, user_id)), count(DISTINCT unit_id) FROM unit_timeline
    WHERE event_type = 'unitprogress_assignment_answered' AND user_id IS NOT NULL
