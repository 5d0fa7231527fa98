-- The user list with each readable stamp in epoch milliseconds.
SELECT *,
    CASE WHEN regexp_full_match(last_updated_timestamp, ' *[+-]?[0-9]{1,15} *')
        THEN CAST(trim(last_updated_timestamp) AS BIGINT) * 1000 END AS updated_ms
FROM user_list
