-- uses: curated_transactions
SELECT
    merchant_id, currency, transaction_date AS fecha,
    coalesce(sum(amount) FILTER (transaction_type = 'pago'), 0)::DECIMAL(28, 2) AS paid_amount,
    coalesce(sum(amount) FILTER (transaction_type = 'reversa'), 0)::DECIMAL(28, 2)
        AS reversed_amount,
    (paid_amount - reversed_amount)::DECIMAL(28, 2) AS net_amount,
    (sum(net_amount) OVER (PARTITION BY merchant_id, currency ORDER BY fecha))::DECIMAL(28, 2)
        AS balance
FROM curated_transactions
WHERE status = 'aprobado' AND transaction_type IN ('pago', 'reversa')
GROUP BY merchant_id, currency, transaction_date
