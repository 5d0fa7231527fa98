-- Roll each learner's enrollments up to one record for their CRM contact, completions in order of time.
SELECT lms_user_id, enrollments, coalesce(len(done), 0) AS completed, total_seconds,
    coalesce(array_to_string([d.lms_course_id FOR d IN done], ','), '') AS completed_course_ids,
    done[-1].course_name AS latest_course_name, done[-1].completed_on AS latest_completed_on
FROM (
    SELECT lms_user_id, count(*) AS enrollments, CAST(coalesce(sum(total_time_seconds), 0) AS BIGINT) AS total_seconds,
        list(e ORDER BY completed_on NULLS FIRST, lms_course_id) FILTER (completion_status = 'Completed') AS done
    FROM current_enrollments e
    WHERE role = 'learner'
    GROUP BY lms_user_id
)
