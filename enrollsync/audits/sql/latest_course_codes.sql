-- The code parts of each course's row that landed last, unless its code is null.
SELECT id AS lms_course_id, template_code, is_template
FROM course_list JOIN split_course_codes USING (src_ord)
WHERE id IS NOT NULL
QUALIFY src_ord = max(src_ord) OVER (PARTITION BY id) AND code IS NOT NULL
