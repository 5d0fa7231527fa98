-- Find only the links that new CRM ids add or make stale, instead of sending every link again.
WITH before AS (SELECT * EXCLUDE (payload) FROM sync_associations)
SELECT edge_type, lms_user_id, lms_course_id, 'add' AS change, from_id, to_id
FROM (SELECT * FROM merged_edges EXCEPT SELECT * FROM before)
UNION ALL
SELECT edge_type, lms_user_id, lms_course_id, 'remove', from_id, to_id
FROM (SELECT * FROM before EXCEPT SELECT * FROM merged_edges)
