-- uses: valid_transaction_copies
SELECT DISTINCT ON (transaction_id)
    transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id, _ingestion_date
FROM valid_transaction_copies
ORDER BY transaction_id, _ingestion_date DESC, copy_number
