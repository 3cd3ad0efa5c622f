-- uses: transaction_copies
SELECT transaction_id, channel, transaction_type, currency, status FROM transaction_copies
