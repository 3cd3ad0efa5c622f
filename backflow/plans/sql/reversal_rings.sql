-- uses: curated_transactions
WITH RECURSIVE links AS (
    SELECT user_id, merchant_id, count(*) FILTER (transaction_type = 'reversa') AS reversals
    FROM curated_transactions
    GROUP BY user_id, merchant_id
    HAVING reversals >= 3 AND reversals >= 0.3 * count(*)
), neighbours AS (
    SELECT DISTINCT a.merchant_id, b.merchant_id AS other
    FROM links AS a JOIN links AS b USING (user_id)
), reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT reachable.merchant_id, neighbours.other
    FROM reachable JOIN neighbours ON neighbours.merchant_id = reachable.other
), ring_links AS (
    SELECT *
    FROM links
    JOIN (SELECT merchant_id, min(other) AS ring_id FROM reachable GROUP BY ALL) USING (merchant_id)
), rings AS (
    SELECT
        ring_id,
        count(DISTINCT user_id) AS ring_users,
        count(DISTINCT merchant_id) AS ring_merchants,
        sum(reversals)::BIGINT AS ring_reversas
    FROM ring_links
    GROUP BY ring_id
)
SELECT *
FROM (
    SELECT 'user' AS member_type, user_id AS member_id, ring_id FROM ring_links
    UNION
    SELECT 'merchant', merchant_id, ring_id FROM ring_links
)
JOIN rings USING (ring_id)
