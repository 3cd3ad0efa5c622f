-- uses: principals, curated_users
SELECT principal_name, curated_users.* REPLACE (
    if(sees_personal_data, full_name, '***MASKED***') AS full_name,
    if(sees_personal_data, document_id, '***MASKED***') AS document_id,
    if(sees_personal_data, email, '***MASKED***') AS email,
    if(sees_personal_data, phone, '***MASKED***') AS phone
)
FROM curated_users
JOIN principals ON sees_users
