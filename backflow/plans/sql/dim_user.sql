-- uses: curated_users
SELECT * EXCLUDE (_ingestion_date) REPLACE (
    '***MASKED***' AS full_name,
    '***MASKED***' AS document_id,
    '***MASKED***' AS email,
    '***MASKED***' AS phone
)
FROM curated_users
