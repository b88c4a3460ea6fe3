"""DuckDB SQL reference query for the centers after one k-means iteration."""

from topicloom.plans.classification_sql import CLASSIFIED_POSTS, SERVING_VECTORS
from topicloom.plans.models_sql import LATEST_GENERATION

UPDATED_CENTERS = f"""
WITH members AS (
    SELECT post_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_posts
    FROM ({CLASSIFIED_POSTS}) WHERE status = 'ok'
), unit AS (
    SELECT post_id, term_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY post_id)) AS part
    FROM ({SERVING_VECTORS})
)
SELECT cluster_id, term_id, sum(part) / n_posts AS weight, n_posts
FROM members JOIN unit USING (post_id) GROUP BY cluster_id, term_id, n_posts
UNION ALL
SELECT cluster_id, term_id, weight, 0
FROM model_centroids ANTI JOIN members USING (cluster_id) WHERE generation = {LATEST_GENERATION}
"""
