-- uses: curated_transactions
WITH approved AS (
    SELECT * FROM curated_transactions WHERE status = 'aprobado'
), paid AS (
    SELECT
        channel,
        date_trunc('week', transaction_date)::DATE AS week_start,
        (max(_ingestion_date) OVER (PARTITION BY channel))::DATE - (week_start + 6) AS observed,
        (
            SELECT min(r.transaction_date) FROM approved AS r
            WHERE r.transaction_type = 'reversa' AND r.reference_id = p.transaction_id
                AND r.transaction_date >= p.transaction_date
        ) - transaction_date AS lag_days
    FROM approved AS p
    WHERE transaction_type = 'pago'
)
SELECT
    channel, week_start,
    count(*) AS payments,
    count(*) FILTER (lag_days <= 1) AS reversed_1d,
    count(*) FILTER (lag_days <= 7) AS reversed_7d,
    count(*) FILTER (lag_days <= 30) AS reversed_30d,
    if(observed >= 1, (20000 * reversed_1d + payments) // (2 * payments), NULL) / 10000 AS tasa_1d,
    if(observed >= 7, (20000 * reversed_7d + payments) // (2 * payments), NULL) / 10000 AS tasa_7d,
    if(observed >= 30, (20000 * reversed_30d + payments) // (2 * payments), NULL) / 10000
        AS tasa_30d
FROM paid
GROUP BY channel, week_start, observed
