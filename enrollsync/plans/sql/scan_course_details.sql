-- Read the units and rosters of the staged courses only.
SELECT * FROM course_details WHERE id IN (SELECT lms_course_id FROM stage_courses)
