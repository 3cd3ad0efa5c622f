-- uses: curated_transactions
SELECT
    user_id, merchant_id, currency, amount, transaction_date AS fecha,
    count(*) AS charges,
    min(transaction_id) AS first_transaction_id,
    count(*) FILTER (transaction_id IN (
        SELECT reference_id FROM curated_transactions
        WHERE transaction_type = 'reversa' AND status = 'aprobado'
    )) AS reversed_charges
FROM curated_transactions
WHERE transaction_type = 'pago' AND status = 'aprobado'
GROUP BY ALL
HAVING charges > 1
