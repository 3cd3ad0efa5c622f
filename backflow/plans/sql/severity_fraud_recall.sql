-- uses: risk_score
WITH minimums AS (
    SELECT *
    FROM (VALUES ('MEDIA', 0.05), ('ALTA', 0.15), ('CRITICA', 0.30)) AS grades(min_severidad, rate),
        unnest([1, 2, 5, 10, 20]) AS volumes(min_transactions)
), confirmed AS (
    SELECT merchant_id, fecha FROM risk_score
    INTERSECT
    SELECT merchant_id, fecha FROM fraud_cases WHERE lower(trim(verdict, ' ')) = 'confirmado'
), flagged AS (
    SELECT DISTINCT min_severidad, min_transactions, merchant_id, fecha
    FROM minimums
    JOIN risk_score ON tasa_reversa >= rate AND total_transactions >= min_transactions
)
SELECT
    min_severidad, min_transactions,
    count(flagged.fecha) AS flagged_days,
    any_value(total) AS confirmed_days,
    count(confirmed.fecha) AS caught_days,
    (20000 * caught_days + flagged_days) // nullif(2 * flagged_days, 0) / 10000 AS case_precision,
    (20000 * caught_days + confirmed_days) // nullif(2 * confirmed_days, 0) / 10000 AS case_recall
FROM (SELECT *, (SELECT count(*) FROM confirmed) AS total FROM minimums)
LEFT JOIN flagged USING (min_severidad, min_transactions)
LEFT JOIN confirmed USING (merchant_id, fecha)
GROUP BY min_severidad, min_transactions
