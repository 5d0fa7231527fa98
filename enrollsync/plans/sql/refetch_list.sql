-- List the LMS requests that still fail after their retries. A record that is gone needs no new request.
SELECT url, endpoint, count(*) AS failures, arg_min(requested_at, request_ord) AS failing_since,
    arg_max(status_code, request_ord) AS last_status, bool_or(any_usable) AS ever_usable
FROM (
    SELECT *, bool_or(usable) OVER (PARTITION BY url) AS any_usable
    FROM parsed_responses
    WHERE endpoint <> 'other'
    QUALIFY NOT bool_or(usable OR verdict = 'empty') OVER (PARTITION BY url ORDER BY request_ord DESC)
)
GROUP BY ALL
