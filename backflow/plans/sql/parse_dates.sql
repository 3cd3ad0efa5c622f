-- uses: transaction_copies
SELECT transaction_id, raw.transaction_date AS raw_date, transaction_date FROM transaction_copies
