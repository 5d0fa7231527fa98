-- List the distinct users on the rosters of the staged courses, active or not.
SELECT DISTINCT lms_user_id FROM listed_seats SEMI JOIN stage_courses USING (lms_course_id)
