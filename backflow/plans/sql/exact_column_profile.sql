-- The raw column profile with its variety counted exactly.
SELECT
    make_timestamp(epoch_us(_ingestion_date))::DATE AS ingestion_day,
    column_name,
    count(*) AS row_count,
    count(*) - count(content) AS null_count,
    count(*) FILTER (trim(content, ' ') = '') AS blank_count,
    max(length(content))::INT AS max_length,
    count(DISTINCT content) AS distinct_estimate
FROM raw_transactions UNPIVOT INCLUDE NULLS (content FOR column_name IN (
    transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id
))
GROUP BY ALL
