-- uses: curated_transactions
SELECT
    r.transaction_id AS reversal_id,
    p.transaction_id AS payment_id,
    r.merchant_id,
    r.amount AS reversal_amount,
    p.amount AS payment_amount,
    greatest(r._ingestion_date, p._ingestion_date) AS matched_at
FROM curated_transactions AS r
JOIN curated_transactions AS p ON p.transaction_id = r.reference_id
WHERE r.transaction_type = 'reversa' AND p.transaction_type = 'pago'
    AND matched_at - INTERVAL 168 HOUR <= least(r._ingestion_date, p._ingestion_date)
