-- uses: curated_transactions, dim_user, dim_channel, standardize_country
SELECT
    segment, country_iso, channel_name,
    count(*) AS total_transactions,
    count(DISTINCT user_id) AS active_users,
    ((20000 * count(*) FILTER (transaction_type = 'reversa') + count(*)) // (2 * count(*)))::DOUBLE
        / 10000 AS tasa_reversa,
    ((20000 * count(*) FILTER (status = 'aprobado') + count(*)) // (2 * count(*)))::DOUBLE
        / 10000 AS tasa_aprobacion
FROM curated_transactions
LEFT JOIN dim_user USING (user_id)
LEFT JOIN standardize_country ON entity = 'users' AND entity_id = user_id
LEFT JOIN dim_channel ON channel_id = channel
GROUP BY segment, country_iso, channel_name
