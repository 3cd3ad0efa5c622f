-- uses: curated_transactions
SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    full_date,
    year(full_date)::INT AS anio,
    quarter(full_date)::INT AS trimestre,
    month(full_date)::INT AS mes,
    monthname(full_date) AS nombre_mes,
    week(full_date)::INT AS semana_anio,
    day(full_date)::INT AS dia_mes,
    dayname(full_date) AS nombre_dia,
    isodow(full_date) > 5 AS es_fin_semana,
    (SELECT count(*) FROM curated_transactions WHERE transaction_date = full_date)
        AS total_transactions
FROM (SELECT DATE '2023-01-01' + range::INT AS full_date FROM range(2922))
