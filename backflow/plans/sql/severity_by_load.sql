-- Each KPI group's running counts and severity after each load that adds to it.
-- uses: curated_transactions
SELECT DISTINCT
    merchant_id, channel, currency, transaction_date AS fecha, _ingestion_date AS alerted_at,
    count(*) OVER so_far AS total_transactions,
    count(*) FILTER (transaction_type = 'reversa') OVER so_far AS total_reversas,
    ((20000 * total_reversas + total_transactions) // (2 * total_transactions))::DOUBLE / 10000
        AS tasa_reversa,
    CASE
        WHEN tasa_reversa >= 0.30 THEN 'CRITICA'
        WHEN tasa_reversa >= 0.15 THEN 'ALTA'
        WHEN tasa_reversa >= 0.05 THEN 'MEDIA'
        ELSE 'NORMAL'
    END AS severidad
FROM curated_transactions
WINDOW so_far AS (
    PARTITION BY merchant_id, channel, currency, transaction_date ORDER BY _ingestion_date
)
