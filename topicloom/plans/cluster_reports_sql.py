"""DuckDB reference queries for the cluster reports."""

from topicloom.plans.classification_sql import (
    CLASSIFIED_POSTS,
    NEAREST_CENTERS,
    SERVING_TOKENS,
)
from topicloom.plans.models_sql import (
    LATEST_GENERATION,
    LATEST_CLUSTERS,
    CENTROID_TERM_WEIGHTS,
)
from topicloom.plans.vocabulary_sql import LATEST_POSTS

MEMBERS = f"""
SELECT * FROM ({CLASSIFIED_POSTS}) JOIN ({LATEST_POSTS}) USING (post_id) WHERE status = 'ok'
"""

CLUSTER_WORDS = f"""
SELECT cluster_id, term_id, word, weight AS score
FROM ({CENTROID_TERM_WEIGHTS}) WHERE generation = {LATEST_GENERATION} AND weight > 0.0001::DOUBLE
"""

CLUSTER_TOP_WORDS = f"""
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY score DESC, word))::INT AS word_rank,
       word, score
FROM ({CLUSTER_WORDS}) WHERE word IS NOT NULL QUALIFY word_rank <= 10
"""

DESCRIBED_CLUSTERS = f"""
WITH asked AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(payload, '[+-]?[0-9]+')
                THEN TRY_CAST(payload AS INT)::BIGINT END AS cluster_id
    FROM service_requests WHERE endpoint = '/query'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY term_id) AS place
    FROM ({CLUSTER_WORDS})
)
SELECT request_id, coalesce(place, 0)::INT AS word_no,
       CASE WHEN cluster_id IS NULL THEN 'bad_request'
            WHEN cluster_id IN ({LATEST_CLUSTERS}) THEN 'ok' ELSE 'No Such Clusterid' END AS status,
       cluster_id, word, score
FROM asked LEFT JOIN numbered USING (cluster_id)
"""

CLUSTER_SIZES = f"""
SELECT cluster_id, count(post_id) AS n_posts,
       count(post_id) / greatest(sum(count(post_id)) OVER (), 1) AS share,
       avg(score) AS mean_score, max(score) AS max_score
FROM ({LATEST_CLUSTERS}) LEFT JOIN ({MEMBERS}) USING (cluster_id) GROUP BY cluster_id
"""

CLUSTER_EXEMPLARS = f"""
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY score, post_id))::INT AS post_rank,
       post_id, score, text
FROM ({MEMBERS}) QUALIFY post_rank <= 5
"""

AUTHOR_PROFILES = f"""
WITH counts AS (
    SELECT author_id, cluster_id, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share
    FROM ({MEMBERS}) GROUP BY author_id, cluster_id
)
SELECT author_id, sum(n)::BIGINT AS n_posts, count(*) AS n_clusters,
       first(cluster_id ORDER BY n DESC, cluster_id) AS top_cluster_id, max(n) AS top_posts,
       first(share ORDER BY n DESC, cluster_id) AS share_of_cluster
FROM counts WHERE author_id IS NOT NULL GROUP BY author_id
"""

CLUSTER_TITLES = f"""
WITH texts AS (SELECT title AS id, post_text AS text FROM title_memo),
     tokens AS (SELECT id, {LATEST_GENERATION} AS generation, unnest({SERVING_TOKENS}) AS term FROM texts)
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY score, id))::INT AS title_rank,
       id AS title, score
FROM ({NEAREST_CENTERS}) WHERE score < 1 QUALIFY title_rank <= 3
"""
