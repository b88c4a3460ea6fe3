"""Schemas and readers for the input tables, stored as ``NAME.parquet`` files or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources import files

# Timestamps are UTC stored as timestamp_ntz, so the session time zone never shifts dates or hours.
SCHEMAS = {
    "posts": (
        "post_id long, author_id long, created_at timestamp_ntz, landed_at timestamp_ntz, "
        "text string"
    ),
    "post_lines": "file_name string, line_offset long, landed_at timestamp_ntz, raw_line string",
    "service_requests": (
        "request_id long, received_at timestamp_ntz, http_method string, endpoint string, "
        "query_string string, payload string"
    ),
    "wiki_pages": "page_id long, title string, stored_at timestamp_ntz, wikitext string",
    "dump_pages": "dump_file string, page_no long, page_xml string",
    "api_replies": (
        "fetch_id long, fetched_at timestamp_ntz, api_action string, asked string, reply string"
    ),
    "title_memo": "title string, post_text string",
    "post_themes": "post_id long, labelled_at timestamp_ntz, theme string",
    "tagged_sentences": "sentence_id long, tokens array<struct<word: string, tag: string>>",
    "word_lexicon": "word string, pos_tag string, is_stop boolean",
    "model_terms": "generation long, term string, term_id long",
    "model_freqs": "generation long, term_id long, doc_count long",
    "model_centroids": "generation long, cluster_id long, term_id long, weight double",
    "model_loads": (
        "load_id long, loaded_at timestamp_ntz, worker_id long, generation long, "
        "centroid_list string"
    ),
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = files.build_stream_reader(spark, SCHEMAS[name], files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # A streaming file source needs a directory or a glob, so match a single file with a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if files.is_file(spark, path) else path
    )
