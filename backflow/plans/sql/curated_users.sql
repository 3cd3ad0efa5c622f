-- uses: user_copies
SELECT
    user_id, full_name, document_id, email, phone, country, segment, registration_date,
    _ingestion_date
FROM user_copies
WHERE copy_number = 1 AND user_id IS NOT NULL AND email IS NOT NULL
