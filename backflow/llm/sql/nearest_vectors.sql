-- For every fiftieth embedding, the five others with the highest quantised inner product.
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.row_no, q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0) AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
