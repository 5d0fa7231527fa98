-- Report each course's learners, completions, mean progress and median study time.
SELECT lms_course_id, count(*) AS learners, count(*) FILTER (completion_status = 'Completed') AS completed,
    completed / learners AS completion_rate, avg(completion_percent) AS mean_percent,
    median(total_time_seconds) AS median_seconds,
    max(completed_on) FILTER (completion_status = 'Completed') AS last_completed_on
FROM current_enrollments
WHERE role = 'learner'
GROUP BY lms_course_id
