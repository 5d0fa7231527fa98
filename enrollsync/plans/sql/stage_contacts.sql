-- Stage the users who changed since the last run as contact records.
SELECT id AS lms_user_id, first_name AS firstname, last_name AS lastname, login, email,
    status AS crm_content_membership_status, CAST(NULL AS VARCHAR) AS most_recent_linkedin_badge
FROM select_changed_users
QUALIFY src_ord = max(src_ord) OVER (PARTITION BY id)
