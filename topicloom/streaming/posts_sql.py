"""DuckDB reference queries for the results of the post streams once all input is processed."""

from topicloom.plans.classification_sql import NEAREST_CENTERS, SERVING_TOKENS
from topicloom.plans.ingestion_sql import CONVERTED_POSTS
from topicloom.plans.models_sql import LATEST_GENERATION
from topicloom.plans.vocabulary_sql import TRAINING_WORDS

DISTINCT_POSTS = f"""
SELECT post_id, max(text) AS text, count(*) AS deliveries FROM ({CONVERTED_POSTS}) GROUP BY post_id
"""

WORD_FREQUENCIES = f"""
SELECT word, count(DISTINCT post_id) AS df, min(landed_at)::DATE AS first_day
FROM (SELECT post_id, landed_at, unnest({TRAINING_WORDS}) AS word FROM posts) GROUP BY word
"""

HOURLY_VOLUMES = f"""
WITH wordings AS (SELECT DISTINCT text FROM posts),
     texts AS (SELECT row_number() OVER (ORDER BY text) AS id, text FROM wordings),
     tokens AS (SELECT id, {LATEST_GENERATION} AS generation, unnest({SERVING_TOKENS}) AS term FROM texts)
SELECT created_at::DATE AS post_day, hour(created_at)::INT AS post_hour, cluster_id,
       count(DISTINCT post_id) AS n_posts
FROM posts JOIN texts USING (text) JOIN ({NEAREST_CENTERS}) USING (id)
WHERE created_at IS NOT NULL AND status = 'ok' GROUP BY ALL
"""
