"""DuckDB SQL for the expected output of the classification streams after all input is read."""

from topicloom.plans.classification_sql import NEAREST_CENTERS, SERVING_TOKENS
from topicloom.plans.ingestion_sql import PARSED_LINES
from topicloom.plans.models_sql import LATEST_GENERATION

PARSED_REQUESTS = f"""
WITH lines AS (
    SELECT request_id AS id, received_at, coalesce(payload, '') AS raw_line, 'tweet' AS text_key
    FROM service_requests WHERE endpoint = '/cluster_tweet'
)
SELECT * FROM ({PARSED_LINES})
"""

# Expects a ``texts`` relation containing the parsed requests and the model generation for each.
REPLIES = f"""
WITH tokens AS (SELECT id, generation, unnest({SERVING_TOKENS}) AS term FROM texts)
SELECT id AS request_id, post_id, generation,
       CASE WHEN reason IS NOT NULL THEN 'bad_request' WHEN generation IS NULL THEN 'no_model'
            ELSE found.status END AS status,
       cluster_id, score
FROM texts JOIN ({NEAREST_CENTERS}) AS found USING (id)
"""

LATEST_MODEL_REPLIES = f"""
WITH texts AS (SELECT *, {LATEST_GENERATION} AS generation FROM ({PARSED_REQUESTS}))
SELECT request_id, post_id, status, cluster_id, score FROM ({REPLIES})
"""

SWAPPED_MODEL_REPLIES = f"""
WITH texts AS (
    SELECT *, (SELECT max(loads.generation) FROM model_loads AS loads
               WHERE loaded_at <= received_at
                 AND loads.generation IN (SELECT generation FROM model_centroids)) AS generation
    FROM ({PARSED_REQUESTS})
)
SELECT request_id, generation, status, cluster_id, score FROM ({REPLIES})
"""
