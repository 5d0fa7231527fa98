-- Replace all three staging tables, and report how many rows were fetched and staged.
SELECT 'courses_fetched' AS measure, count(*) AS row_count FROM course_list
UNION ALL SELECT 'users_fetched', count(*) FROM user_list
UNION ALL SELECT 'courses_staged', count(*) FROM stage_courses
UNION ALL SELECT 'contacts_staged', count(*) FROM stage_contacts
UNION ALL SELECT 'instances_staged', count(*) FROM unnamed_instances
