-- Vectors of one label are linked at a cosine of 0.98; a group is whatever links connect.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id AS node, other.vec_id AS target
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS node FROM embeddings
    UNION
    SELECT vec_id, target FROM reached JOIN links USING (node)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
       min(node) AS component_id, min(node) = vec_id AS kept
FROM reached
GROUP BY vec_id
