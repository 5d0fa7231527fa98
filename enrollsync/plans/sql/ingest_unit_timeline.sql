-- Parse the raw timeline responses, and keep the events that the landed timeline lacks.
WITH fetched AS (
    SELECT asked_id AS unit_id, regexp_extract(url, '/gettimeline/event_type:([^,]*),unit_id:[0-9]+$', 1) AS event_type,
        try_cast(item ->> 'user_id' AS BIGINT) AS user_id,
        to_timestamp(try_cast(item ->> 'timestamp' AS BIGINT)) AS event_time, min(request_ord) AS first_request_ord
    FROM response_elements
    WHERE endpoint = 'timeline' AND regexp_full_match(item ->> 'user_id', '[0-9]{1,18}')
        AND regexp_full_match(item ->> 'timestamp', '[0-9]{1,10}')
    GROUP BY ALL
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM unit_timeline t
    WHERE t.unit_id = f.unit_id AND t.event_type = f.event_type AND t.user_id = f.user_id
        AND t.event_time = f.event_time
) AS is_new
FROM fetched f
