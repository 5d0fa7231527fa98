-- List the rows of the user list that are stamped after the mark, before the last one per user is picked.
SELECT * FROM stamped_users WHERE id IS NOT NULL AND updated_ms > (SELECT mark FROM high_water_mark)
