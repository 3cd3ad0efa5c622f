-- Leaves out the original record, which holds the processing time.
SELECT
    'Usuario sin ID o sin Email' AS motivo_rechazo,
    user_id,
    '***MASKED***' AS full_name,
    '***MASKED***' AS document_id,
    '***MASKED***' AS email,
    '***MASKED***' AS phone,
    country,
    source_file
FROM raw_users
WHERE user_id IS NULL OR raw_users.email IS NULL
