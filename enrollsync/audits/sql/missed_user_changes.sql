-- Find user changes that the high-water mark lets slip, because they came late or with an unreadable stamp.
WITH checked AS (
    SELECT u.*, coalesce(updated_ms > epoch_ms(previous_poll), false) AS passes
    FROM user_snapshots u JOIN consecutive_polls USING (polled_at)
    WHERE source = 'user_list'
)
SELECT id AS lms_user_id, polled_at, if(is_new, 'new', 'changed') AS kind, updated_ms AS stamp_ms,
    (SELECT min(l.polled_at) FROM checked l WHERE l.id = c.id AND l.polled_at > c.polled_at
        AND l.passes) AS recovered_at
FROM checked c
WHERE differs AND NOT passes
