"""Jobs that parse landed JSON lines into posts and quarantine the invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.layout import spread, with_group_size
from topicloom.operators.posts import (
    filter_valid_posts,
    deduplicate_by_max_text,
    get_latest_posts,
    parse_legacy_crawler_posts,
    parse_posts,
    rejected,
    assign_unique_ids,
)
from topicloom.sources import landing
from topicloom.sources.line_offsets import read_placed_lines
from topicloom.sources.tables import read_table
from topicloom.sources.versioned import UpsertTable
from topicloom.workspace import (
    run_concurrently,
    new_scratch_path,
    save,
    scratch_scope,
    snapshot,
)

ARCHIVE_SCHEMA = "post_id long, landed_at timestamp_ntz, text string, outcome string"


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed lines with enough partitions to parse them on every core."""
    return spread(read_table(spark, data_dir, "post_lines"), "file_name", "line_offset")


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Materialize the result of ``parse_posts``, retaining ``raw_line`` only for invalid lines."""
    raw_line_if_invalid = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    return snapshot(
        parse_posts(lines).withColumn("raw_line", raw_line_if_invalid)
    ).frame


@scratch_scope()
def convert_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Read and parse each line once, without a shuffle, then write the posts and quarantine."""
    return write_posts_and_quarantine(parse_and_materialize(lines), out_dir)


def write_posts_and_quarantine(
    parsed: DataFrame, out_dir: str, mode: str = "error"
) -> DataFrame:
    """Write valid lines to ``posts`` and invalid ones to ``quarantine``; return the posts."""
    posts, _ = run_concurrently(
        parsed.sparkSession,
        lambda: save(
            filter_valid_posts(parsed).select("post_id", "text"),
            f"{out_dir}/posts",
            mode,
        ),
        lambda: save(rejected(parsed), f"{out_dir}/quarantine", mode),
    )
    return posts


def convert_folder(
    spark: SparkSession, landing_dir: str, out_dir: str, with_offsets: bool = False
) -> DataFrame:
    """Convert a folder of JSON-lines files to ``(post_id, text)``, quarantining invalid lines.

    A quarantined line has its file's timestamp, or its ``byte_offset`` if ``with_offsets`` is set.
    """
    read_lines = read_placed_lines if with_offsets else landing.read_lines
    return convert_lines(read_lines(spark, landing_dir), out_dir)


def convert_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the table of landed lines to ``(post_id, text)``, quarantining invalid lines."""
    lines = read_landed_lines(spark, data_dir)
    return convert_lines(lines, out_dir or new_scratch_path(spark, "converted"))


def quarantine_post_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid landed lines with their file, offset and first validation error."""
    invalid_lines = rejected(parse_posts(read_landed_lines(spark, data_dir)))
    path = f"{out_dir or new_scratch_path(spark, 'rejected')}/quarantine"
    return save(
        invalid_lines.select("file_name", "line_offset", "reason", "raw_line"), path
    )


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and first-seen posts per file to detect broken or replayed feeds."""
    parsed = parse_posts(read_landed_lines(spark, data_dir))
    by_file_and_id = parsed.groupBy("file_name", "post_id")
    id_stats = snapshot(
        by_file_and_id.agg(
            F.count("*").alias("lines"), F.min("landed_at").alias("first")
        )
    ).frame
    is_valid = F.col("post_id").isNotNull()
    file_stats = id_stats.groupBy("file_name").agg(
        F.sum("lines").alias("n_lines"),
        F.sum(F.when(is_valid, F.col("lines")).otherwise(0)).alias("n_accepted"),
        F.sum(F.when(is_valid, 0).otherwise(F.col("lines"))).alias("n_rejected"),
        F.count("post_id").alias("n_ids"),
    )
    first_file = F.min(F.struct("first", "file_name"))["file_name"]
    first_seen = (
        id_stats.filter(is_valid).groupBy("post_id").agg(first_file.alias("file_name"))
    )
    first_seen_counts = first_seen.groupBy("file_name").agg(
        F.count("*").alias("n_first_ids")
    )
    return file_stats.join(first_seen_counts, "file_name", "left").fillna(
        {"n_first_ids": 0}
    )


def get_posts_to_upsert(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the ``landed`` posts that are new or newer than their archived version.

    ``landed`` must be deduplicated. ``outcome`` is ``inserted``, ``updated`` or, if the text is
    unchanged, ``kept``.
    """
    existing = archived.select("post_id", F.struct("landed_at", "text").alias("held"))
    is_new = F.col("held").isNull()
    outcome = (
        F.when(is_new, "inserted")
        .when(F.col("text") != F.col("held.text"), "updated")
        .otherwise("kept")
    )
    upserts = landed.join(existing, "post_id", "left").filter(
        is_new | (F.struct("landed_at", "text") > F.col("held"))
    )
    return upserts.withColumn("outcome", outcome)


def upsert_lines(archive: UpsertTable, lines: DataFrame) -> None:
    """Parse ``lines`` and upsert the posts that are new or newer than their archived version."""
    archive.commit(
        get_posts_to_upsert(
            get_latest_posts(filter_valid_posts(parse_posts(lines))), archive.read()
        )
    )


def merge_landing_into_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive deduplicated by post id, then upsert the landed posts into it."""
    out_dir = out_dir or new_scratch_path(spark, "merged")
    archive = UpsertTable(spark, f"{out_dir}/archive", ARCHIVE_SCHEMA, ["post_id"])
    archived = get_latest_posts(read_table(spark, data_dir, "posts"))
    archive.commit(archived.withColumn("outcome", F.lit("kept")), version=0)
    upsert_lines(archive, read_landed_lines(spark, data_dir))
    return archive.read().select("post_id", "text", "outcome")


def union_real_and_generated_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the landed posts and the ``title_memo`` fact posts into one corpus with unique ids."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    lines = read_landed_lines(spark, data_dir)
    landed = snapshot(
        deduplicate_by_max_text(filter_valid_posts(parse_posts(lines)))
    ).frame
    fact_posts = read_table(spark, data_dir, "title_memo").withColumnRenamed(
        "post_text", "text"
    )
    generated_posts = assign_unique_ids(fact_posts, ["title"], taken=landed).frame
    real_posts = landed.select(
        F.lit("real").alias("origin"),
        F.col("post_id").cast("string").alias("post_key"),
        "post_id",
        "text",
    )
    landing.write_lines(
        landing.to_json_lines(generated_posts), f"{out_dir}/generated_lines"
    )
    corpus = real_posts.union(
        generated_posts.select(F.lit("generated"), "title", "post_id", "text")
    )
    return save(corpus, f"{out_dir}/corpus")


def recover_generated_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the legacy crawler's single-quoted lines as JSON posts and report its reused ids.

    Its id counter reset on every run, so new ids are derived from the file name and line offset.
    """
    out_dir = out_dir or new_scratch_path(spark, "recovered")
    legacy_posts = parse_legacy_crawler_posts(read_table(spark, data_dir, "post_lines"))
    posts = assign_unique_ids(legacy_posts, ["file_name", "line_offset"]).frame
    landing.write_lines(landing.to_json_lines(posts), f"{out_dir}/recovered_lines")
    return with_group_size(posts.drop("post_id"), "old_id", "id_uses")
