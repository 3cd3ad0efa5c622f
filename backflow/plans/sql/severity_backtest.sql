-- uses: risk_score
WITH followed AS (
    SELECT
        judged.merchant_id, judged.channel, judged.currency, judged.fecha,
        judged.tasa_reversa AS rate, judged.total_transactions AS volume,
        coalesce(sum(later.total_transactions), 0) AS transactions,
        coalesce(sum(later.total_reversas), 0) AS reversals
    FROM risk_score AS judged
    LEFT JOIN risk_score AS later
        ON later.merchant_id = judged.merchant_id AND later.fecha - judged.fecha BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT
    CASE
        WHEN rate >= 0.30 THEN 'CRITICA'
        WHEN rate >= 0.15 THEN 'ALTA'
        WHEN rate >= 0.05 THEN 'MEDIA'
        ELSE 'NORMAL'
    END AS severidad,
    if(volume >= 20, 20, if(volume >= 5, 5, if(volume >= 2, 2, 1))) AS min_transactions,
    count(*) AS kpi_rows,
    count(*) FILTER (transactions > 0) AS followed_rows,
    (2 * sum((20000 * reversals + transactions) // nullif(2 * transactions, 0)) + followed_rows)
        // nullif(2 * followed_rows, 0) / 10000 AS later_tasa
FROM followed
GROUP BY severidad, min_transactions
