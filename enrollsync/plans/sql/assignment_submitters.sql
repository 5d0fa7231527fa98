-- Find, for each staged course, the users who answered any of its assignments.
SELECT DISTINCT lms_course_id, lms_user_id FROM assignment_units JOIN scan_unit_timeline USING (unit_id)
