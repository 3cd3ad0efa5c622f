-- uses: curated_transactions
SELECT DISTINCT ON (r.transaction_id)
    r.transaction_id,
    count(p.transaction_id) OVER (PARTITION BY r.transaction_id) AS candidates,
    p.transaction_id AS payment_id,
    (r.transaction_date - p.transaction_date)::INT AS lag_days
FROM curated_transactions AS r
LEFT JOIN curated_transactions AS p
    ON p.transaction_type = 'pago' AND p.status = 'aprobado'
    AND p.user_id = r.user_id AND p.merchant_id = r.merchant_id AND p.currency = r.currency
    AND p.amount >= r.amount
    AND p.transaction_date BETWEEN r.transaction_date - 30 AND r.transaction_date
WHERE r.transaction_type = 'reversa' AND r.reference_id = 'SIN_REFERENCIA'
ORDER BY r.transaction_id, p.amount <> r.amount, p.transaction_date DESC, p.transaction_id
