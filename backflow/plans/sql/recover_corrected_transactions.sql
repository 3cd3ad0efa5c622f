-- uses: transaction_copies, valid_transaction_copies
SELECT
    transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id, _ingestion_date,
    (SELECT min(_ingestion_date) FROM transaction_copies WHERE transaction_id = v.transaction_id)
        AS first_seen
FROM valid_transaction_copies AS v
QUALIFY copy_number = min(copy_number) OVER (PARTITION BY transaction_id) AND copy_number > 1
