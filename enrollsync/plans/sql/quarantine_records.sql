-- List every source record that staging refuses, so that it can be fixed in the LMS.
SELECT 'user_list' AS source, src_ord, 0 AS position, if(updated_ms IS NULL, 'bad_stamp', 'null_id') AS reason
FROM stamped_users
WHERE updated_ms IS NULL OR id IS NULL AND updated_ms > (SELECT mark FROM high_water_mark)
UNION ALL
SELECT 'course_list', src_ord, 0, reason FROM converted_courses WHERE reason = 'bad_stamp' OR due AND reason IS NOT NULL
UNION ALL
SELECT 'user_details', src_ord, position, reason
FROM flatten_enrollments SEMI JOIN affected_users USING (lms_user_id)
WHERE reason = 'null_id' OR reason IS NOT NULL AND lms_course_id IN (SELECT lms_course_id FROM stage_courses)
