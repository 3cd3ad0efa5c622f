-- uses: curated_transactions, curated_merchants, standardize_country
SELECT
    date_trunc('month', transaction_date)::DATE AS month_start,
    country_iso,
    merchant_id,
    merchant_name,
    count(*) AS total_transactions,
    count(*) FILTER (transaction_type = 'reversa') AS total_reversas,
    ((20000 * total_reversas + total_transactions) // (2 * total_transactions))::DOUBLE / 10000
        AS tasa_reversa,
    row_number() OVER (
        PARTITION BY month_start, country_iso
        ORDER BY tasa_reversa DESC, total_transactions DESC, merchant_id
    )::INT AS place
FROM curated_transactions
LEFT JOIN curated_merchants USING (merchant_id)
LEFT JOIN standardize_country ON entity = 'merchants' AND entity_id = merchant_id
GROUP BY month_start, country_iso, merchant_id, merchant_name
HAVING total_transactions >= 20 AND total_reversas > 0
QUALIFY place <= 10
