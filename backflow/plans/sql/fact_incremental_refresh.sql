-- uses: curated_transactions, fact_transactions
SELECT
    transaction_date,
    transaction_date IN (
        SELECT transaction_date FROM curated_transactions
        WHERE _ingestion_date >= TIMESTAMP '2025-01-25'
    ) AS refreshed,
    count(*) AS fact_rows,
    count(DISTINCT transaction_id) AS total_transactions,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    coalesce(sum(score_riesgo::DECIMAL(5, 2)), 0)::DOUBLE AS score_sum
FROM fact_transactions
GROUP BY transaction_date
