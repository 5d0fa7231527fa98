-- Count per poll the courses that are sent again unchanged just for their custom fields, and their seats.
WITH standing AS (
    SELECT id, polled_at,
        [name, code, description, custom_field_3, custom_field_4, custom_field_5, custom_field_6,
            custom_field_7] AS content
    FROM course_list
    WHERE id IS NOT NULL
    QUALIFY src_ord = max(src_ord) OVER (PARTITION BY id, polled_at) AND list_count(content[4:]) > 0
)
SELECT p.polled_at, count(DISTINCT c.id) AS standing_courses, count(DISTINCT b.id) AS unchanged_courses,
    count(DISTINCT (b.id, s.lms_user_id)) FILTER (s.lms_user_id IS NOT NULL) AS unchanged_seats
FROM consecutive_polls p
LEFT JOIN standing c ON c.polled_at = p.polled_at
LEFT JOIN standing b ON b.polled_at = p.previous_poll AND b.id = c.id AND b.content IS NOT DISTINCT FROM c.content
LEFT JOIN listed_seats s ON s.lms_course_id = b.id AND s.polled_at <= p.polled_at
WHERE p.source = 'course_list'
GROUP BY p.polled_at
