-- Each date field of the course list with the wall time that its text holds, if any.
WITH texts AS (
    SELECT src_ord,
        unnest(['last_update_on', 'custom_field_3', 'custom_field_4', 'custom_field_5', 'custom_field_6']) AS field,
        unnest([last_update_on, custom_field_3, custom_field_4, custom_field_5, custom_field_6]) AS typed
    FROM course_list
), split AS (
    SELECT *, regexp_extract(
        typed,
        '(?i)^(?:[^0-9]* )?(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|[a-z]+ \d\d?, \d{4})'
            || '(?:(?:T| |, )(\d\d?:\d\d)(?:(:[0-5]\d)(?:\.\d+)?)?'
            || '(?:( [AP]M)|(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d))?)?(?: [^0-9]*)?$',
        ['date', 'clock', 'seconds', 'half', 'zone']) AS p
    FROM texts
), parsed AS (
    SELECT *,
        try_strptime(p.date, ['%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y', '%B %d, %Y', '%b %d, %Y']) AS midnight,
        CASE WHEN p.clock = '' THEN TIME '00:00:00'
            WHEN p.half = '' THEN CAST(try_strptime(p.clock || p.seconds, ['%H:%M', '%H:%M:%S']) AS TIME)
            ELSE CAST(try_strptime(p.clock || p.seconds || p.half, ['%I:%M %p', '%I:%M:%S %p']) AS TIME)
        END AS time_of_day
    FROM split
)
SELECT src_ord, field, typed, p.zone <> '' AS has_offset,
    CASE WHEN year(midnight) > 0 THEN CAST(midnight AS DATE) + time_of_day END AS wall
FROM parsed
