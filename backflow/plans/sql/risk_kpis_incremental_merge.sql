-- uses: curated_transactions, risk_score
WITH at_cutoff AS (
    SELECT
        (merchant_id, channel, currency, transaction_date) AS kpi_group,
        count(*) AS n,
        (20000 * count(*) FILTER (transaction_type = 'reversa') + n) // (2 * n) * 0.0001 AS rate,
        ((sum(amount) * 2000000)::HUGEINT + n) // (2 * n) / 1000000 AS mean
    FROM curated_transactions
    WHERE _ingestion_date < TIMESTAMP '2025-01-15'
    GROUP BY merchant_id, channel, currency, transaction_date
)
SELECT
    risk_score.* EXCLUDE (monto_aprobado, avg_amount),
    if(n IS NULL, 'insert', 'update') AS change_type,
    n AS old_transactions,
    rate::DOUBLE AS old_tasa_reversa,
    round(70 * rate + if(mean > 5000, 30, if(mean > 1000, 15, 5)), 2)::DOUBLE AS old_score_riesgo
FROM risk_score
LEFT JOIN at_cutoff ON kpi_group IS NOT DISTINCT FROM (merchant_id, channel, currency, fecha)
WHERE total_transactions > coalesce(n, 0)
