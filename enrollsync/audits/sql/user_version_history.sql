-- Build the table user_versions: each user's profile over time, with periods that leave no gaps.
SELECT id AS lms_user_id, CAST(row_number() OVER in_time AS INTEGER) AS version, first_name, last_name, login, email,
    status, polled_at AS valid_from, lead(polled_at) OVER in_time AS valid_to
FROM user_snapshots
WHERE differs
WINDOW in_time AS (PARTITION BY id ORDER BY polled_at)
