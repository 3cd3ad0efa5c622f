-- uses: curated_transactions
SELECT
    merchant_id, channel, currency, transaction_date AS fecha,
    count(*) AS total_transactions,
    count(*) FILTER (transaction_type = 'reversa') AS total_reversas,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    coalesce(sum(amount) FILTER (status = 'aprobado'), 0)::DECIMAL(28, 2) AS monto_aprobado,
    (((total_amount * 2000000)::HUGEINT + total_transactions) // (2 * total_transactions))
        ::DECIMAL(22, 0) * 0.000001 AS avg_amount
FROM curated_transactions
GROUP BY merchant_id, channel, currency, transaction_date
