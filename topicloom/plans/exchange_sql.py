"""DuckDB reference queries for the sequence file and Spark ML round trips."""

from topicloom.plans.vocabulary_sql import TRAINING_VECTORS

ML_FEATURE_ENTRIES = f"SELECT post_id, term_id, weight FROM ({TRAINING_VECTORS})"

POST_RECORDS = """
SELECT post_id::VARCHAR AS record_key, text AS record_value FROM posts WHERE text IS NOT NULL
"""

IMPORTED_VOCABULARY = """
SELECT generation, term, term_id, doc_count
FROM model_terms LEFT JOIN model_freqs USING (generation, term_id)
WHERE term_id BETWEEN -2147483648 AND 2147483647
"""
