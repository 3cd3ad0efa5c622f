-- Where the raw rows of each day end up, if anomalies need five transactions.
-- uses: judged_records, curated_transactions, anomalies
WITH flagged AS (
    SELECT transaction_id
    FROM curated_transactions AS t
    SEMI JOIN anomalies AS a
        ON a.merchant_id = t.merchant_id AND a.channel IS NOT DISTINCT FROM t.channel
            AND a.fecha = t.transaction_date AND a.total_transactions >= 5
)
SELECT
    source_name,
    _ingestion_date::DATE AS ingestion_day,
    count(*) AS bronze_rows,
    count(*) FILTER (failed_rules = '' AND copy_number = 1) AS silver_rows,
    count(*) FILTER (failed_rules <> '') AS quarantined_rows,
    count(*) FILTER (failed_rules = '' AND copy_number > 1) AS duplicate_rows,
    if(source_name = 'transactions', silver_rows, NULL) AS fact_rows,
    CASE
        WHEN source_name = 'transactions'
            THEN count(*) FILTER (copy_number = 1 AND record_key IN (FROM flagged))
    END AS flagged_rows
FROM judged_records
GROUP BY source_name, ingestion_day
