-- Each poll of a list but the first, with the one before.
SELECT source, polled_at, lag(polled_at) OVER (PARTITION BY source ORDER BY polled_at) AS previous_poll
FROM (SELECT 'user_list' AS source, polled_at FROM user_list UNION SELECT 'course_list', polled_at FROM course_list)
QUALIFY previous_poll IS NOT NULL
