-- Every text value of the two lists.
SELECT 'user_list' AS source, src_ord, polled_at, id, column_name, value
FROM user_list UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_ord, polled_at, id))))
UNION ALL
SELECT 'course_list', src_ord, polled_at, id, column_name, value
FROM course_list UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_ord, polled_at, id))))
