-- Per poll and user, the row that landed last, and whether its profile differs from the user's row before.
SELECT *, row_number() OVER in_time = 1 AS is_new,
    [first_name, last_name, login, email, status]
        IS DISTINCT FROM lag([first_name, last_name, login, email, status]) OVER in_time AS differs
FROM (SELECT * FROM stamped_users WHERE id IS NOT NULL QUALIFY src_ord = max(src_ord) OVER (PARTITION BY id, polled_at))
WINDOW in_time AS (PARTITION BY id ORDER BY polled_at)
