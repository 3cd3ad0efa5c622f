-- uses: curated_transactions, curated_users
SELECT
    user_id,
    segment,
    count(*) AS total_transactions,
    count(*) FILTER (transaction_type = 'reversa') AS total_reversas,
    count(DISTINCT merchant_id) FILTER (transaction_type = 'reversa') AS merchants_reversed,
    max(transaction_date) FILTER (transaction_type = 'reversa') AS last_reversal,
    ((20000 * total_reversas + total_transactions) // (2 * total_transactions))::DOUBLE / 10000
        AS tasa_reversa,
    CASE
        WHEN tasa_reversa >= 0.30 THEN 'CRITICA'
        WHEN tasa_reversa >= 0.15 THEN 'ALTA'
        WHEN tasa_reversa >= 0.05 THEN 'MEDIA'
        ELSE 'NORMAL'
    END AS severidad
FROM curated_transactions
LEFT JOIN curated_users USING (user_id)
GROUP BY user_id, segment
