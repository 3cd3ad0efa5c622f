-- Active merchants and users by day, week and month, counted exactly.
-- uses: curated_transactions
SELECT
    channel,
    period,
    date_trunc(period, transaction_date)::DATE AS period_start,
    count(*) AS total_transactions,
    count(DISTINCT merchant_id) AS merchants_activos,
    count(DISTINCT user_id) AS usuarios_activos
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM curated_transactions)
GROUP BY ALL
