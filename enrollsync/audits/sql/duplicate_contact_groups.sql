-- Group the LMS accounts that share an email or a login, up to case and spaces, directly or in chains.
WITH RECURSIVE handles AS (
    SELECT id, unnest(['email', 'login']) AS kind,
        translate(trim(unnest([email, login]), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz') AS handle
    FROM (SELECT * FROM user_list WHERE id IS NOT NULL QUALIFY src_ord = max(src_ord) OVER (PARTITION BY id))
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY kind, handle) AS hub FROM handles WHERE handle <> '' QUALIFY id <> hub
), links AS (
    SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes
), reach AS (
    SELECT DISTINCT hub AS id, hub AS origin FROM spokes
    UNION SELECT b, origin FROM reach JOIN links ON a = id WHERE b > origin
)
SELECT id AS lms_user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY id
