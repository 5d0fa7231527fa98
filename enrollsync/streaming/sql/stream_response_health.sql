-- Watch LMS traffic and failures per endpoint in time windows. A late response updates its own window.
SELECT to_timestamp(floor(epoch(requested_at) / 900) * 900) AS window_start, endpoint, count(*) AS requests,
    count(*) FILTER (verdict = 'empty') AS empty, count(*) FILTER (verdict = 'failed') AS failed,
    count(*) FILTER (NOT usable) AS unusable, count(*) FILTER (status_code = 429) AS throttled,
    CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM parsed_responses
GROUP BY ALL
