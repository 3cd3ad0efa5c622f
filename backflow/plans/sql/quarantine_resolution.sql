-- uses: judged_records
WITH settled AS (
    SELECT
        source_name, record_key, reason,
        CASE
            WHEN record_key IS NULL THEN 'no_key'
            WHEN bool_or(failed_rules = '' AND copy_number = 1) OVER copies THEN 'curated'
            WHEN bool_or(failed_rules = '') OVER copies THEN 'recoverable'
            ELSE 'unresolved'
        END AS outcome
    FROM judged_records
    WINDOW copies AS (PARTITION BY source_name, record_key)
)
SELECT source_name, outcome, count(*) AS row_count, count(DISTINCT record_key) AS key_count
FROM settled
WHERE reason IS NOT NULL
GROUP BY ALL
