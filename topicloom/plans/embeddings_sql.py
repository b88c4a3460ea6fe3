"""DuckDB reference queries for nearest-centroid classification of embeddings."""

USABLE_EMBEDDINGS = """
SELECT vec_id, label, embedding::DOUBLE[] AS embedding
FROM embeddings
WHERE len(embedding) = (SELECT len(embedding) FROM embeddings WHERE embedding IS NOT NULL
                        GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1)
  AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
  AND len(list_filter(embedding, lambda x: x <> 0)) > 0
"""

NEAREST_LABELS = f"""
WITH entries AS (
    SELECT vec_id, label, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS place
    FROM ({USABLE_EMBEDDINGS})
), centers AS (
    SELECT label AS nearest_label, place, avg(x) AS c
    FROM entries WHERE label IS NOT NULL GROUP BY ALL
), distances AS (
    SELECT vec_id, nearest_label,
           round(1 - sum(x * c) / sqrt(sum(x * x)) / sqrt(sum(c * c)), 9) AS distance
    FROM entries JOIN centers USING (place) GROUP BY ALL HAVING sum(c * c) > 0
)
SELECT vec_id, nearest_label, distance
FROM embeddings LEFT JOIN distances USING (vec_id)
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, nearest_label) = 1
"""
