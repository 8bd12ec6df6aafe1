"""Brute-force (all-pairs) versions of the corpus queries expressible in DuckDB SQL, used as references in tests."""

_VALID_VECTORS_SQL = """
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE vectors AS MATERIALIZED ({_VALID_VECTORS_SQL} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM vectors a, vectors b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT links.other, origin FROM reached JOIN links USING (vec_id) WHERE origin < links.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""

NEAREST_BY_INNER_PRODUCT_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(vector, lambda x: floor(64 * x)) AS vector FROM ({_VALID_VECTORS_SQL})
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q, vectors c WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
