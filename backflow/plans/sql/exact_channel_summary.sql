-- The channel summary with active merchants and users counted exactly.
-- uses: curated_transactions
SELECT
    channel, transaction_date AS fecha,
    count(*) AS total_transactions,
    count(*) FILTER (transaction_type = 'reversa') AS total_reversas,
    count(*) FILTER (status = 'aprobado') AS total_aprobadas,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    (((total_amount * 2000000)::HUGEINT + total_transactions) // (2 * total_transactions))
        ::DECIMAL(22, 0) * 0.000001 AS avg_amount,
    count(DISTINCT merchant_id) AS merchants_activos,
    count(DISTINCT user_id) AS usuarios_activos,
    ((20000 * total_reversas + total_transactions) // (2 * total_transactions))::DOUBLE / 10000
        AS tasa_reversa,
    ((20000 * total_aprobadas + total_transactions) // (2 * total_transactions))::DOUBLE / 10000
        AS tasa_aprobacion
FROM curated_transactions
GROUP BY channel, transaction_date
