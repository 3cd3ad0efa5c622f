-- uses: dim_channel, dim_date, dim_merchant, dim_user, fact_transactions
SELECT check_name, (SELECT count(*) FROM fact_transactions) AS fact_rows, bad_rows, bad_keys
FROM (
    SELECT 'dim_merchant', count(*), count(DISTINCT [merchant_id])
    FROM fact_transactions ANTI JOIN dim_merchant USING (merchant_id)
    UNION ALL
    SELECT 'dim_user', count(*), count(DISTINCT [user_id])
    FROM fact_transactions ANTI JOIN dim_user USING (user_id)
    UNION ALL
    SELECT 'dim_channel', count(*), count(DISTINCT [channel])
    FROM fact_transactions ANTI JOIN dim_channel ON channel = channel_id
    UNION ALL
    SELECT 'dim_date', count(*), count(DISTINCT [transaction_date])
    FROM fact_transactions ANTI JOIN dim_date ON transaction_date = full_date
    UNION ALL
    SELECT 'fact_grain', count(*), count(DISTINCT transaction_id)
    FROM (
        SELECT * FROM fact_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) > 1
    )
) AS checks (check_name, bad_rows, bad_keys)
