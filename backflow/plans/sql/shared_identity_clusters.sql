-- uses: curated_users
WITH RECURSIVE holders AS (
    SELECT user_id, kind, content
    FROM curated_users UNPIVOT (content FOR kind IN (document_id, email, phone))
    WHERE trim(content, ' 0') <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM holders AS a JOIN holders AS b USING (kind, content)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.user_id, links.other
    FROM reachable JOIN links ON links.user_id = reachable.other
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY user_id
HAVING cluster_size > 1
