-- For every twentieth vector, the 20 others of highest inner product after rounding down to 1/64.
WITH sound AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), padded AS (
    SELECT vec_id, list_resize(vector, max(len(vector)) OVER () + 1, 0) AS vector FROM sound
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM padded AS asked
    JOIN padded AS other ON other.vec_id != asked.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
