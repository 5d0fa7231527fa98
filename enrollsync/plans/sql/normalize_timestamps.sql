-- Convert each date field of the course list to epoch milliseconds, and flag what cannot be read.
SELECT src_ord, field, ms AS epoch_ms, ms IS NOT NULL OR coalesce(typed, '') = '' AS valid
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(typed, '[0-9]{1,15}') THEN CAST(typed AS BIGINT) * 1000
            ELSE epoch_ms(wall) END AS ms
    FROM course_wall_times
    WHERE field <> 'custom_field_5'
)
