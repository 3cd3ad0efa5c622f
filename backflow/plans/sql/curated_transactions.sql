-- uses: valid_transaction_copies
SELECT
    transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id, _ingestion_date
FROM valid_transaction_copies
WHERE copy_number = 1
