-- Summarize why the CRM refuses requests, by object, status, category and offending property.
WITH refusals AS (
    SELECT *, regexp_extract(doc ->> '$.message', '(?s)\[.*') AS tail
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM crm_replies WHERE status_code >= 400)
), listed AS (
    SELECT *, json_extract(CASE WHEN json_valid(tail) THEN tail END, '$[*]') AS items FROM refusals
), problems AS (
    SELECT *, unnest(if(list_bool_and([json_type(i) = 'OBJECT' FOR i IN items]), items, [NULL])) AS problem FROM listed
)
SELECT object_type, status_code,
    if(json_type(doc, '$.category') NOT IN ('NULL', 'OBJECT', 'ARRAY'), doc ->> '$.category', 'none') AS category,
    if(json_type(problem, '$.error') NOT IN ('NULL', 'OBJECT', 'ARRAY'), problem ->> '$.error', 'none') AS error_code,
    if(json_type(problem, '$.name') NOT IN ('NULL', 'OBJECT', 'ARRAY'), problem ->> '$.name', 'none') AS property,
    count(DISTINCT ack_ord) AS replies, min(received_at) AS first_at, max(received_at) AS last_at
FROM problems
GROUP BY ALL
