"""DuckDB reference queries for the classification jobs.

They compare every text with every centroid by brute force, which is slow but easy to verify.
"""

from topicloom.plans.models_sql import (
    LATEST_GENERATION,
    PREVIOUS_GENERATION,
    WORKER_ASSIGNMENTS,
)
from topicloom.plans.vocabulary_sql import LATEST_POSTS, POST_TERMS

SERVING_TOKENS = "regexp_extract_all(text, '[^[:space:][:punct:]]+')"

POST_TOKENS = f"""
SELECT post_id AS id, {LATEST_GENERATION} AS generation, unnest({SERVING_TOKENS}) AS term FROM ({LATEST_POSTS})
"""

# Requires the relation ``tokens(id, generation, term)``.
TOKEN_WEIGHTS = """
SELECT id, generation, term_id, count(*) AS occurrences,
       sqrt(count(*)) * (1 + ln(2000000 / (doc_count + 1))) AS weight
FROM tokens JOIN model_terms USING (generation, term) JOIN model_freqs USING (generation, term_id)
GROUP BY id, generation, term_id, doc_count
"""

# Requires the relation ``tokens(id, generation, term)``.
CENTER_DISTANCES = f"""
WITH weights AS ({TOKEN_WEIGHTS}), text_lengths AS (
    SELECT id, generation, sqrt(sum(weight * weight)) AS text_length FROM weights GROUP BY ALL
), center_lengths AS (
    SELECT generation, cluster_id, sqrt(sum(weight * weight)) AS center_length
    FROM model_centroids GROUP BY ALL HAVING center_length > 0
), products AS (
    SELECT id, cluster_id, sum(weights.weight * center.weight) AS product
    FROM weights JOIN model_centroids AS center USING (generation, term_id) GROUP BY ALL
)
SELECT id, cluster_id, round(1 - coalesce(product, 0) / text_length / center_length, 9) AS score
FROM text_lengths JOIN center_lengths USING (generation) LEFT JOIN products USING (id, cluster_id)
"""

# Requires the relations ``texts(id)`` and ``tokens(id, generation, term)``.
NEAREST_CENTERS = f"""
WITH nearest AS (
    SELECT id, min({{'score': score, 'cluster_id': cluster_id}}) AS best
    FROM ({CENTER_DISTANCES}) GROUP BY id
)
SELECT id,
       CASE WHEN best IS NOT NULL THEN 'ok'
            WHEN id IN (SELECT id FROM ({TOKEN_WEIGHTS})) THEN 'no_model'
            ELSE 'no_known_terms' END AS status,
       best.cluster_id AS cluster_id, best.score AS score
FROM texts LEFT JOIN nearest USING (id)
"""

CLASSIFIED_POSTS = f"""
WITH texts AS (SELECT DISTINCT post_id AS id FROM posts), tokens AS ({POST_TOKENS})
SELECT id AS post_id, status, cluster_id, score FROM ({NEAREST_CENTERS})
"""

SERVING_VECTORS = f"""
WITH tokens AS ({POST_TOKENS})
SELECT id AS post_id, term_id, occurrences, weight FROM ({TOKEN_WEIGHTS})
"""

KNOWN_TERMS = f"(SELECT term FROM model_terms WHERE generation = {LATEST_GENERATION})"

SERVING_TOKEN_COUNTS = f"""
WITH pieces AS (
    SELECT post_id, text = '' AS is_empty, unnest(parts) AS piece,
           generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_split_to_array(text, '[[:space:][:punct:]]') AS parts
          FROM ({LATEST_POSTS}))
)
SELECT post_id, coalesce(max(place) FILTER (piece <> '' OR is_empty), 0) AS n_pieces,
       count(nullif(piece, '')) AS n_tokens, count(DISTINCT nullif(piece, '')) AS n_distinct,
       count(term) FILTER (piece <> '') AS n_known
FROM pieces LEFT JOIN {KNOWN_TERMS} ON piece = term
GROUP BY post_id
"""

UNKNOWN_TOKEN_RANKING = f"""
WITH unknown AS (
    SELECT term AS token, count(DISTINCT id) AS n_posts
    FROM ({POST_TOKENS}) WHERE term NOT IN {KNOWN_TERMS} GROUP BY term
)
SELECT token, (row_number() OVER (ORDER BY n_posts DESC, token))::INT AS token_rank, n_posts,
       lower(token) IN {KNOWN_TERMS} AS known_if_lowered
FROM unknown QUALIFY token_rank <= 1000
"""

CLASSIFIED_BY_TRAINING_TERMS = f"""
WITH usual AS ({CLASSIFIED_POSTS}),
     texts AS (SELECT DISTINCT post_id AS id FROM posts),
     tokens AS (SELECT post_id AS id, {LATEST_GENERATION} AS generation, term FROM ({POST_TERMS}))
SELECT post_id, found.status, found.cluster_id, found.score,
       found.cluster_id IS DISTINCT FROM usual.cluster_id AS changed
FROM ({NEAREST_CENTERS}) AS found JOIN usual ON id = post_id
"""

CLASSIFIED_ACROSS_SHARDS = f"""
WITH ideal AS ({CLASSIFIED_POSTS}), tokens AS ({POST_TOKENS}), answers AS (
    SELECT id AS post_id,
           min({{'score': score, 'cluster_id': cluster_id, 'worker_id': worker_id}}) AS answer
    FROM ({CENTER_DISTANCES}) JOIN ({WORKER_ASSIGNMENTS}) USING (cluster_id) GROUP BY id, worker_id
), winners AS (SELECT post_id, min(answer) AS best FROM answers GROUP BY post_id)
SELECT post_id, best.worker_id AS worker_id, best.cluster_id AS cluster_id, best.score AS score,
       coalesce(best.cluster_id <> ideal.cluster_id, true) AS missed
FROM ideal LEFT JOIN winners USING (post_id) WHERE status <> 'no_known_terms'
"""

CLUSTER_MIGRATION = f"""
WITH newer AS ({CLASSIFIED_POSTS}),
     texts AS (SELECT DISTINCT post_id AS id FROM posts),
     tokens AS (SELECT id, {PREVIOUS_GENERATION} AS generation, term FROM ({POST_TOKENS}))
SELECT older.cluster_id AS old_cluster_id, newer.cluster_id AS new_cluster_id, count(*) AS n_posts
FROM ({NEAREST_CENTERS}) AS older JOIN newer ON id = post_id GROUP BY ALL
"""
