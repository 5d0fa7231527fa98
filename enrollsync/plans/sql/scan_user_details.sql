-- Read the profiles and enrollments of the affected users only.
SELECT id, * EXCLUDE (id) FROM user_details WHERE id IN (SELECT lms_user_id FROM affected_users)
