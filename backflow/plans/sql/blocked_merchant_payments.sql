-- uses: curated_transactions, transactions_merchant_asof
SELECT
    merchant_id, merchant_version AS version, merchant_status AS status, currency,
    count(*) AS payments,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    min(_ingestion_date) AS first_seen,
    max(_ingestion_date) AS last_seen
FROM curated_transactions AS t
JOIN transactions_merchant_asof USING (transaction_id, merchant_id, _ingestion_date)
WHERE transaction_type = 'pago' AND t.status = 'aprobado'
    AND merchant_status IN ('inactivo', 'suspendido')
GROUP BY ALL
