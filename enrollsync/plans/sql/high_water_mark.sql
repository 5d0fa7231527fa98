-- The start of the last finished run.
SELECT coalesce(max(last_modified_time), 0) AS mark FROM time_tracking
