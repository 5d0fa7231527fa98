-- Keep a contacts table current from arriving user lists. No mark applies, so late-stamped changes count.
SELECT id AS lms_user_id, first_name AS firstname, last_name AS lastname, login, email,
    status AS crm_content_membership_status, src_ord,
    min(polled_at) OVER per_user AS first_seen, max(polled_at) OVER per_user AS last_seen,
        count(*) OVER per_user AS rows_seen
FROM user_list
WHERE id IS NOT NULL
WINDOW per_user AS (PARTITION BY id)
QUALIFY src_ord = max(src_ord) OVER per_user
