-- Parse the raw course-list responses into the table courses.
SELECT request_ord, position, row_number() OVER (ORDER BY request_ord, position) - 1 AS list_ord, id,
    item ->> 'name' AS name, item ->> 'code' AS code, item ->> 'description' AS description,
    item ->> 'last_update_on' AS last_update_on, item ->> 'custom_field_3' AS custom_field_3,
    item ->> 'custom_field_4' AS custom_field_4, item ->> 'custom_field_5' AS custom_field_5,
    item ->> 'custom_field_6' AS custom_field_6, item ->> 'custom_field_7' AS custom_field_7
FROM response_elements
WHERE endpoint = 'course_list' AND id IS NOT NULL
