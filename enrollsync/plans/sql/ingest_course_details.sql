-- Upsert raw course-detail responses into latest_course_details, and list its units and rosters.
SELECT asked_id AS lms_course_id, if(array_name = 'units', 'unit', 'user') AS kind, position, id AS member_id,
    CASE WHEN array_name = 'units' THEN item ->> 'type' END AS unit_type, request_ord
FROM response_elements
WHERE endpoint = 'course_detail' AND array_name IN ('units', 'users') AND id IS NOT NULL
