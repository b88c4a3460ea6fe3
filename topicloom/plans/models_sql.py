"""DuckDB SQL reference queries for the model jobs."""

LATEST_GENERATION = "(SELECT max(generation) FROM model_centroids)"
PREVIOUS_GENERATION = f"(SELECT max(generation) FROM model_centroids WHERE generation < {LATEST_GENERATION})"

LATEST_CLUSTERS = f"SELECT DISTINCT cluster_id FROM model_centroids WHERE generation = {LATEST_GENERATION}"

CENTROID_TERM_WEIGHTS = """
SELECT generation, cluster_id, term_id, weight, min(term) AS word
FROM model_centroids LEFT JOIN model_terms USING (generation, term_id) GROUP BY ALL
"""

MODEL_LOAD_REPORT = """
WITH facts AS (
    SELECT generation, 'term' AS kind FROM model_terms
    UNION ALL SELECT generation, 'freq' FROM model_freqs
    UNION ALL SELECT generation, CASE WHEN max(weight) = 0 THEN 'zero center' ELSE 'center' END
              FROM model_centroids GROUP BY generation, cluster_id
    UNION ALL SELECT generation, 'lone term'
              FROM model_terms ANTI JOIN model_freqs USING (generation, term_id)
    UNION ALL SELECT generation, 'lone freq'
              FROM model_freqs ANTI JOIN model_terms USING (generation, term_id)
    UNION ALL SELECT generation, 'lone entry'
              FROM model_centroids ANTI JOIN model_terms USING (generation, term_id)
)
SELECT generation,
       count(*) FILTER (kind = 'term') AS n_terms,
       count(*) FILTER (kind = 'freq') AS n_freqs,
       count(*) FILTER (kind IN ('center', 'zero center')) AS n_centroids,
       count(*) FILTER (kind = 'lone term') AS terms_without_freq,
       count(*) FILTER (kind = 'lone freq') AS freqs_without_term,
       count(*) FILTER (kind = 'lone entry') AS entries_without_term,
       count(*) FILTER (kind = 'zero center') AS zero_centers,
       n_terms > 0 AND n_freqs > 0 AND n_centroids > 0 AS is_complete
FROM facts GROUP BY generation
"""

PUBLISHED_GENERATIONS = f"""
WITH published AS (
    SELECT *, row_number() OVER (ORDER BY generation) AS turn,
           row_number() OVER (ORDER BY generation DESC) AS age
    FROM ({MODEL_LOAD_REPORT}) WHERE is_complete
)
SELECT generation, [2, 1, 3][(turn - 1) % 3 + 1] AS slot, age = 1 AS is_current,
       CASE WHEN age <= 3 THEN n_terms END AS n_terms,
       CASE WHEN age <= 3 THEN n_centroids END AS n_centroids
FROM published
"""

CENTROID_ID_LINES = """
SELECT DISTINCT generation, cluster_id, cluster_id || chr(9) AS id_line FROM model_centroids
"""

# The distinct cluster ids of each well-formed load request.
ASSIGNED_CLUSTER_IDS = """
WITH pieces AS (
    SELECT load_id, worker_id, generation, trim(unnest(split(centroid_list, ',')), ' ') AS piece
    FROM model_loads
)
SELECT DISTINCT load_id, worker_id, generation, TRY_CAST(piece AS BIGINT) AS cluster_id
FROM pieces WHERE piece <> ''
QUALIFY bool_and(regexp_full_match(piece, '[0-9]{1,18}')) OVER (PARTITION BY load_id)
"""

WORKER_ASSIGNMENTS = f"""
SELECT worker_id, cluster_id FROM ({ASSIGNED_CLUSTER_IDS}) WHERE generation = {LATEST_GENERATION}
QUALIFY load_id = max(load_id) OVER (PARTITION BY worker_id)
"""

LOADED_SHARDS = f"""
WITH loaded AS (
    SELECT load_id, coalesce(max(n_terms), 0) AS n_terms, coalesce(max(n_freqs), 0) AS n_freqs,
           count(id_line) AS n_centroids,
           coalesce(string_agg(cluster_id::VARCHAR, ' ' ORDER BY cluster_id)
                    FILTER (id_line IS NOT NULL), '') AS cluster_ids
    FROM ({ASSIGNED_CLUSTER_IDS}) LEFT JOIN ({CENTROID_ID_LINES}) USING (generation, cluster_id)
         LEFT JOIN ({MODEL_LOAD_REPORT}) USING (generation)
    GROUP BY load_id
)
SELECT load_id, worker_id, CASE WHEN n_terms IS NULL THEN 'error' ELSE 'loaded' END AS status,
       n_terms, n_freqs, n_centroids, cluster_ids
FROM model_loads LEFT JOIN loaded USING (load_id)
"""

SHARD_COVERAGE = f"""
SELECT cluster_id, count(worker_id) AS n_workers,
       CASE WHEN count(known) = 0 THEN 'unknown' WHEN n_workers = 0 THEN 'unserved'
            WHEN n_workers = 1 THEN 'ok' ELSE 'overlap' END AS status
FROM (SELECT cluster_id, true AS known FROM ({LATEST_CLUSTERS}))
     FULL JOIN ({WORKER_ASSIGNMENTS}) USING (cluster_id)
GROUP BY cluster_id
"""

CLUSTER_PREDECESSORS = f"""
WITH unit AS (
    SELECT generation, cluster_id, word,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY generation, cluster_id)) AS weight
    FROM ({CENTROID_TERM_WEIGHTS}) AS entries WHERE word IS NOT NULL AND entries.weight > 0
), pairs AS (
    SELECT newer.cluster_id, older.cluster_id AS previous_cluster_id,
           round(1 - sum(newer.weight * older.weight), 9) AS distance
    FROM unit AS newer JOIN unit AS older USING (word)
    WHERE newer.generation = {LATEST_GENERATION} AND older.generation = {PREVIOUS_GENERATION} GROUP BY ALL
), links AS (
    SELECT * FROM pairs WHERE distance < 1
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY distance, previous_cluster_id) = 1
)
SELECT * FROM ({LATEST_CLUSTERS}) LEFT JOIN links USING (cluster_id)
"""
