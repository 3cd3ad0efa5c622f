-- uses: principals, curated_users
SELECT
    principal_name,
    (SELECT count(*) FROM curated_users WHERE sees_users) AS visible_users,
    sees_personal_data
FROM principals
