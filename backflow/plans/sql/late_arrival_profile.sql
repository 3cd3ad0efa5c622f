-- uses: curated_transactions
SELECT
    transaction_date AS fecha,
    count(*) AS total_transactions,
    count(*) FILTER (_ingestion_date::DATE - transaction_date > 1) AS late_transactions,
    count(*) FILTER (_ingestion_date::DATE < transaction_date) AS early_transactions,
    max(_ingestion_date::DATE - transaction_date)::INT AS max_delay_days,
    count(DISTINCT _ingestion_date) AS loads,
    list(_ingestion_date ORDER BY _ingestion_date)[(99 * count(*) + 99) // 100] AS settled_at
FROM curated_transactions
GROUP BY transaction_date
