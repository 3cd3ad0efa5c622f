-- What each principal's roles entitle it to.
SELECT
    principal_name,
    bool_or(role_name IN ('ingenieria', 'riesgo')) AS sees_users,
    bool_or(role_name = 'ingenieria') AS sees_personal_data
FROM role_members
GROUP BY principal_name
