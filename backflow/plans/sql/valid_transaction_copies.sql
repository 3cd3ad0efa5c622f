-- The copies that pass all five transaction rules.
-- uses: transaction_copies
SELECT *
FROM transaction_copies
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL
    AND amount > 0 AND transaction_date IS NOT NULL
