-- uses: merchant_daily_metrics
SELECT
    *,
    ((20000 * total_reversas + total_transactions) // (2 * total_transactions))::DOUBLE / 10000
        AS tasa_reversa,
    round(
        70 * tasa_reversa::DECIMAL(9, 4) + if(avg_amount > 5000, 30, if(avg_amount > 1000, 15, 5)),
        2
    )::DOUBLE AS score_riesgo
FROM merchant_daily_metrics
