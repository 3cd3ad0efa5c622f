-- uses: curated_transactions
SELECT
    days.merchant_id,
    fecha,
    count(*) FILTER (transaction_date > fecha - 7) AS transactions_7d,
    count(*) FILTER (transaction_date > fecha - 7 AND transaction_type = 'reversa') AS reversas_7d,
    ((20000 * reversas_7d + transactions_7d) // (2 * transactions_7d))::DOUBLE / 10000 AS tasa_7d,
    count(*) AS transactions_30d,
    count(*) FILTER (transaction_type = 'reversa') AS reversas_30d,
    ((20000 * reversas_30d + transactions_30d) // (2 * transactions_30d))::DOUBLE / 10000
        AS tasa_30d,
    CASE
        WHEN tasa_7d >= 0.30 THEN 'CRITICA'
        WHEN tasa_7d >= 0.15 THEN 'ALTA'
        WHEN tasa_7d >= 0.05 THEN 'MEDIA'
        ELSE 'NORMAL'
    END AS severidad
FROM (SELECT DISTINCT merchant_id, transaction_date AS fecha FROM curated_transactions) AS days
JOIN curated_transactions AS recent
    ON recent.merchant_id = days.merchant_id AND transaction_date BETWEEN fecha - 29 AND fecha
GROUP BY days.merchant_id, fecha
