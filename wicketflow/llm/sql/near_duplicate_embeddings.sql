-- Vectors grouped by chains of links, where a link is a cosine of at least 0.95.
WITH RECURSIVE usable AS (
    SELECT row_number() OVER () AS row_no, vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.row_no, a.vec_id AS a, b.vec_id AS b
    FROM usable AS a JOIN usable AS b ON len(a.vector) = len(b.vector) AND a.row_no <> b.row_no
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM embeddings
JOIN (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id) USING (vec_id)
LEFT JOIN (SELECT DISTINCT a AS vec_id, count(*) AS n_links FROM links GROUP BY row_no, a) USING (vec_id)
