-- uses: judged_records
SELECT
    'silver_' || source_name AS flow_name,
    _ingestion_date AS loaded_at,
    count(*) AS input_rows,
    count(*) FILTER (copy_number = 1 AND failed_rules = '') AS num_output_rows,
    count(*) FILTER (copy_number = 1 AND failed_rules <> '') AS dropped_records
FROM judged_records
GROUP BY ALL
