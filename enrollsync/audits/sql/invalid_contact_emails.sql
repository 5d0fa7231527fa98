-- Flag the staged contacts whose email is malformed, with the repaired address where trimming is enough.
WITH checked AS (
    SELECT lms_user_id, email, trim(email, E' \t\r\n') AS trimmed,
        [CASE WHEN regexp_matches(e, '[ \t\r\n]') THEN 'white_space'
            WHEN len(string_split(e, '@')) <> 2 OR starts_with(e, '@') THEN 'at_sign'
            WHEN NOT contains(split_part(e, '@', 2), '.') OR list_contains(string_split(split_part(e, '@', 2), '.'), '')
                THEN 'domain' END FOR e IN [email, trimmed]] AS problems
    FROM stage_contacts
    WHERE email <> ''
)
SELECT lms_user_id, email, problems[1] AS problem, CASE WHEN problems[2] IS NULL THEN trimmed END AS repaired
FROM checked
WHERE problem IS NOT NULL
