"""DuckDB reference query for post silhouettes, using a cross join of posts and clusters."""

from topicloom.plans.classification_sql import CLASSIFIED_POSTS, SERVING_VECTORS

POST_SILHOUETTES = f"""
WITH members AS MATERIALIZED (
    SELECT post_id, cluster_id FROM ({CLASSIFIED_POSTS}) WHERE status = 'ok'
), entries AS MATERIALIZED (
    SELECT post_id, cluster_id, term_id,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY post_id)) AS weight
    FROM ({SERVING_VECTORS}) JOIN members USING (post_id)
), sums AS (
    SELECT cluster_id AS other_id, term_id, sum(weight) AS total FROM entries GROUP BY ALL
), cosines AS (
    SELECT post_id, other_id, sum(weight * total) AS summed
    FROM entries JOIN sums USING (term_id) GROUP BY ALL
), means AS (
    SELECT post_id, cluster_id, other_id,
           round((n - coalesce(summed, 0)) / nullif(n - (cluster_id = other_id)::INT, 0), 9) AS mean
    FROM members CROSS JOIN (SELECT cluster_id AS other_id, count(*) AS n FROM members GROUP BY ALL)
         LEFT JOIN cosines USING (post_id, other_id)
), best AS (
    SELECT post_id, cluster_id, max(mean) FILTER (cluster_id = other_id) AS own,
           min({{'mean': mean, 'id': other_id}}) FILTER (cluster_id <> other_id) AS rival
    FROM means GROUP BY ALL
)
SELECT post_id, cluster_id, own AS own_distance, rival.id AS rival_cluster_id,
       rival.mean AS rival_distance,
       CASE WHEN rival IS NOT NULL
            THEN coalesce((rival.mean - own) / nullif(greatest(rival.mean, own), 0), 0)
       END AS silhouette
FROM best
"""
