-- List the assignments of the staged courses: the units whose timelines a run needs.
SELECT lms_course_id, unit_id FROM listed_units SEMI JOIN stage_courses USING (lms_course_id)
WHERE assignment_since IS NOT NULL
