-- Parse the raw user-list responses into the table users, keeping each user's place in the list.
SELECT request_ord, position, id, item ->> 'first_name' AS first_name, item ->> 'last_name' AS last_name,
    item ->> 'login' AS login, item ->> 'email' AS email, item ->> 'status' AS status,
    item ->> 'last_updated_timestamp' AS last_updated_timestamp
FROM response_elements
WHERE endpoint = 'user_list' AND id IS NOT NULL
