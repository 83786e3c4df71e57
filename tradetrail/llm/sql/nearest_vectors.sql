WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY product DESC, c.vec_id)::INT AS rank,
       c.vec_id, product::BIGINT AS score
FROM vectors q, vectors c, (SELECT list_inner_product(q.vector, c.vector) AS product)
WHERE q.vec_id % 50 = 0 AND c.vec_id != q.vec_id
QUALIFY rank <= 5
