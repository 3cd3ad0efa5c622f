-- uses: judged_records
SELECT
    source_name,
    CASE WHEN copy_number > 1 THEN 'duplicate' WHEN failed_rules = '' THEN 'curated' ELSE 'dropped'
    END AS fate,
    reason IS NOT NULL AS quarantined,
    count(*) AS row_count
FROM judged_records
GROUP BY ALL
