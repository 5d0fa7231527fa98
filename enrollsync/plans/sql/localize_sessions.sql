-- Turn each course's live session from local wall time into a UTC instant and a time label.
WITH walls AS (
    SELECT src_ord, typed, CASE WHEN NOT has_offset THEN wall END AS wall
    FROM course_wall_times
    WHERE field = 'custom_field_5'
)
SELECT src_ord,
    epoch_ms(timezone('US/Eastern', wall)) AS live_session_datetime,
    strftime(wall, '%H:%M:%S ') || if(live_session_datetime - epoch_ms(wall) = 4 * 3600000, 'EDT',
        'EST') AS session_time,
    typed IS NULL OR wall IS NOT NULL AS valid
FROM walls
