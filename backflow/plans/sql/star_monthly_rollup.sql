-- uses: fact_transactions_by_currency, dim_date, dim_merchant
SELECT
    (3 - grouping(anio) - grouping(mes) - grouping(category))::INT AS depth,
    currency, anio, mes, category,
    count(*) AS total_transactions,
    count(*) FILTER (transaction_type = 'reversa') AS total_reversas,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(DISTINCT merchant_id) AS merchants,
    ((20000 * total_reversas + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS tasa_reversa
FROM fact_transactions_by_currency
JOIN dim_date ON full_date = transaction_date
LEFT JOIN dim_merchant USING (merchant_id)
GROUP BY currency, ROLLUP (anio, mes, category)
