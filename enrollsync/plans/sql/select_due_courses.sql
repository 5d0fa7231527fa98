-- Say for each row of the course list whether the next run must sync it, and why.
SELECT c.src_ord, c.id, t.epoch_ms AS updated_ms,
    CASE WHEN NOT t.valid THEN 'bad_stamp'
        WHEN coalesce(custom_field_3, custom_field_4, custom_field_5, custom_field_6, custom_field_7) IS NOT NULL
            THEN 'custom_fields'
        WHEN t.epoch_ms IS NULL THEN 'bad_stamp'
        WHEN t.epoch_ms > (SELECT mark FROM high_water_mark) THEN 'changed'
        ELSE 'unchanged'
    END AS decision,
    t.valid AND (coalesce(custom_field_3, custom_field_4, custom_field_5, custom_field_6, custom_field_7) IS NOT NULL
        OR coalesce(t.epoch_ms > (SELECT mark FROM high_water_mark), false)) AS due
FROM course_list c
JOIN normalize_timestamps t ON t.src_ord = c.src_ord AND t.field = 'last_update_on'
