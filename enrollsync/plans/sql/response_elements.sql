-- The array elements of all usable list and timeline responses, and of each record's last usable detail response.
WITH counted AS (
    SELECT * FROM parsed_responses
    WHERE usable
    QUALIFY endpoint NOT LIKE '%detail' OR request_ord = max(request_ord) OVER (PARTITION BY endpoint, asked_id)
), arrays AS (
    SELECT *, unnest(['courses', 'units', 'users', 'top']) AS array_name,
        unnest([json_extract(doc, '$.courses[*]'), json_extract(doc, '$.units[*]'), json_extract(doc, '$.users[*]'),
            json_extract(doc, '$[*]')]) AS items
    FROM counted
)
SELECT *, CASE WHEN regexp_full_match(item ->> '$.id', '[0-9]{1,18}') THEN CAST(item ->> '$.id' AS BIGINT) END AS id
FROM (
    SELECT request_ord, url, endpoint, asked_id, doc, array_name, unnest(items) AS item,
        CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position
    FROM arrays
)
