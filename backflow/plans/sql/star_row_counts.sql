-- uses: dim_channel, dim_date, dim_merchant, dim_user, fact_transactions
SELECT *
FROM (
    VALUES
        ('dim_channel', (SELECT count(*) FROM dim_channel)),
        ('dim_date', (SELECT count(*) FROM dim_date)),
        ('dim_merchant', (SELECT count(*) FROM dim_merchant)),
        ('dim_user', (SELECT count(*) FROM dim_user)),
        ('fact_transactions', (SELECT count(*) FROM fact_transactions))
) AS counts (vista, total_filas)
