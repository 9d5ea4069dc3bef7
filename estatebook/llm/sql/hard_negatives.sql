WITH usable AS (
    SELECT vec_id, label, [floor(256 * entry::DOUBLE) FOR entry IN embedding] AS steps
    FROM embeddings
    WHERE label IS NOT NULL AND list_bool_and([isfinite(entry) IS TRUE FOR entry IN embedding])
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
           list_dot_product(anchor.steps, other.steps)::BIGINT AS score
    FROM usable AS anchor
    JOIN usable AS other ON anchor.vec_id % 50 = 0 AND anchor.vec_id != other.vec_id
), positives AS (
    SELECT * FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
       row_number() OVER (
           PARTITION BY anchor_id, positive.vec_id ORDER BY negative.score DESC, negative.vec_id
       )::INTEGER AS rank,
       negative.vec_id AS negative_id, positive.score AS positive_score,
       negative.score AS negative_score
FROM positives AS positive
JOIN scored AS negative USING (anchor_id)
WHERE NOT negative.is_alike
  AND 100 * negative.score BETWEEN 50 * positive.score AND 95 * positive.score
QUALIFY rank <= 3
