-- uses: transaction_copies
SELECT transaction_id, transaction_type, reference_id FROM transaction_copies
