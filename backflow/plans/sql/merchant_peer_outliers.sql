-- uses: curated_transactions, curated_merchants
WITH totals AS (
    SELECT merchant_id, category, count(*) AS n, count(*) FILTER (transaction_type = 'reversa') AS r
    FROM curated_merchants
    JOIN curated_transactions USING (merchant_id)
    GROUP BY ALL
), compared AS (
    SELECT *, (sum(r) OVER peers - r) / nullif(sum(n) OVER peers - n, 0) AS p
    FROM totals
    WINDOW peers AS (PARTITION BY category)
)
SELECT
    merchant_id, category, n AS total_transactions, r AS total_reversas, p AS peer_rate,
    CASE WHEN p > 0 AND p < 1 THEN round((r - n * p) / sqrt(n * p * (1 - p)), 4) END AS z_score,
    coalesce(z_score >= 3, false) AS is_outlier
FROM compared
