-- Unnest every fetched enrollment into a typed row with its user's profile, and a reason if it is bad.
WITH elements AS (
    SELECT * EXCLUDE (courses), unnest(courses) AS e, generate_subscripts(courses, 1) AS place FROM user_details
), converted AS (
    SELECT *, [e.completed_on_timestamp, e.completion_percentage, e.total_time_seconds] AS texts,
        [CAST(try_cast(nullif(regexp_extract(t, '^ *[+-]?[0-9]{1,15}(\.0+)? *$'), '') AS DECIMAL(20, 1)) AS BIGINT)
            FOR t IN texts] AS numbers
    FROM elements
)
SELECT src_ord, polled_at, id AS lms_user_id, first_name AS firstname, last_name AS lastname, email, status,
    custom_field_4 AS company_cohort_id, CAST(place - 1 AS INTEGER) AS position,
    numbers[1] * 1000 AS completed_on, numbers[2] AS completion_percent, numbers[3] AS total_time_seconds,
    e.id AS lms_course_id, e.name AS course_name, e.role, e.completion_status, e.total_time, e.last_accessed_unit_url,
    CASE WHEN e.id IS NULL THEN 'null_id' WHEN e.name IS NULL THEN 'null_name'
        WHEN list_count(numbers) < list_count(texts) THEN 'bad_number' END AS reason
FROM converted
