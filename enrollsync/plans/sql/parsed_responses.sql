-- Each distinct LMS response with its endpoint, its body if that is JSON, and whether it has the right shape.
WITH routed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc,
        CASE WHEN ends_with(url, '/api/v1/users/') THEN 'user_list'
            WHEN ends_with(url, '/api/v1/courses/') THEN 'course_list'
            WHEN regexp_matches(url, '/api/v1/users/id:[0-9]{1,18}$') THEN 'user_detail'
            WHEN regexp_matches(url, '/api/v1/courses/id:[0-9]{1,18}$') THEN 'course_detail'
            WHEN regexp_matches(url, '/api/v1/gettimeline/event_type:[^,]*,unit_id:[0-9]{1,18}$') THEN 'timeline'
            ELSE 'other' END AS endpoint
    FROM lms_responses
)
SELECT *, try_cast(regexp_extract(url, '[0-9]+$') AS BIGINT) AS asked_id,
    CASE WHEN contains(body, 'does not exist') THEN 'empty' WHEN contains(body, 'error') THEN 'failed'
        ELSE 'ok' END AS verdict,
    coalesce(CASE endpoint WHEN 'other' THEN false
        WHEN 'user_detail' THEN json_type(doc, '$.courses') = 'ARRAY'
        WHEN 'course_detail' THEN json_type(doc, '$.units') = 'ARRAY' AND json_type(doc, '$.users') = 'ARRAY'
        ELSE json_type(doc) = 'ARRAY' END, false) AS usable
FROM routed
