-- For each course, find the top courses that its learners most often take as well.
WITH taken AS (
    SELECT lms_user_id, lms_course_id, count(*) OVER (PARTITION BY lms_course_id) AS size
    FROM current_enrollments
    WHERE role = 'learner'
)
SELECT a.lms_course_id,
    CAST(row_number() OVER (PARTITION BY a.lms_course_id ORDER BY count(*) DESC, b.lms_course_id) AS INTEGER) AS rank,
    b.lms_course_id AS other_course_id, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS overlap
FROM taken a JOIN taken b ON a.lms_user_id = b.lms_user_id AND a.lms_course_id <> b.lms_course_id
GROUP BY a.lms_course_id, b.lms_course_id, a.size, b.size
QUALIFY rank <= 5
