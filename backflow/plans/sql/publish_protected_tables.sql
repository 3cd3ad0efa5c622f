-- uses: principals, curated_users, user_copies, quarantine_union
WITH published AS (
    SELECT
        unnest(['silver_users', 'dim_user']) AS tabla, count(*) AS total, count(*) AS users,
        flatten(list([full_name, document_id, email, phone])) AS personal
    FROM curated_users
    UNION ALL
    SELECT
        'quarantine', (SELECT count(*) FROM quarantine_union), count(*),
        flatten(list([raw.full_name, raw.document_id, raw.email, raw.phone]))
    FROM user_copies
    WHERE user_id IS NULL OR email IS NULL
)
SELECT
    principal_name, tabla,
    if(sees_users, total, 0) AS visible_rows,
    CASE
        WHEN sees_personal_data THEN coalesce(len([v FOR v IN personal IF v = '***MASKED***']), 0)
        ELSE if(sees_users, 4 * users, 0)
    END AS masked_values,
    if(sees_personal_data, coalesce(len([v FOR v IN personal IF v <> '***MASKED***']), 0), 0)
        AS clear_values
FROM principals, published
