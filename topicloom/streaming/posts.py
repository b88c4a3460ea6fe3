"""Streams over incoming posts: conversion, document frequencies and hourly cluster volumes.

Duplicates must be detected no matter how late they arrive, so a watermark could never expire the
state. State is therefore kept in tables on shared storage rather than in the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.tokens import tokenize_training_words
from topicloom.operators.classifier import Classifier
from topicloom.operators.layout import spread
from topicloom.operators.posts import filter_valid_posts, parse_posts, rejected
from topicloom.sources import landing
from topicloom.sources.line_offsets import lines_of, stream_file_metadata
from topicloom.sources.lookup import LookupTable
from topicloom.sources.models import read_published_model
from topicloom.sources.tables import stream_table
from topicloom.sources.versioned import AppendTable, UpsertTable
from topicloom.streaming.runner import Pace, run
from topicloom.workspace import new_scratch_path, snapshot


def convert_stream(
    stream: DataFrame,
    out_dir: str,
    pace: Pace = Pace(),
    to_lines: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Upsert streamed lines into ``posts`` by id, and append invalid ones to ``quarantine``.

    If the stream's rows are not already lines, ``to_lines`` converts each micro-batch to lines.
    """
    spark = stream.sparkSession
    posts = UpsertTable(
        spark,
        f"{out_dir}/posts",
        "post_id long, text string, deliveries long",
        keys=["post_id"],
        combine={"text": F.max, "deliveries": F.sum},
    )
    empty_df = to_lines(spark.createDataFrame([], stream.schema).limit(0))
    quarantine_schema = rejected(parse_posts(empty_df)).schema.simpleString()
    quarantine = AppendTable(spark, f"{out_dir}/quarantine", quarantine_schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_posts(to_lines(batch)).persist()
        try:
            quarantine.commit(rejected(parsed), batch_id)
            by_id = filter_valid_posts(parsed).groupBy("post_id")
            posts.commit(
                by_id.agg(
                    F.max("text").alias("text"), F.count("*").alias("deliveries")
                ),
                batch_id,
            )
        finally:
            parsed.unpersist()

    run(stream, process_batch, out_dir, pace)
    return posts.read()


def watch_folder(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    pace: Pace = Pace(),
    with_offsets: bool = False,
) -> DataFrame:
    """Convert the files in a landing directory that earlier runs have not processed.

    A quarantined line carries its file's timestamp or, if ``with_offsets`` is set, its
    ``byte_offset`` in that file.
    """
    if with_offsets:
        new_files = stream_file_metadata(spark, landing_dir, pace.files_per_batch)
        return convert_stream(
            new_files, out_dir, pace, partial(lines_of, folder=landing_dir)
        )
    lines = landing.stream_lines(spark, landing_dir, pace.files_per_batch)
    return convert_stream(lines, out_dir, pace)


def convert_posts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally convert the ``post_lines`` table, deduplicating posts by id."""
    lines = stream_table(spark, data_dir, "post_lines", pace.files_per_batch)
    return convert_stream(lines, out_dir or new_scratch_path(spark, "converted"), pace)


def deduplicate_across_batches(
    seen: LookupTable, records: DataFrame, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Commit and return the distinct ``records`` of a batch's posts not seen in earlier batches.

    Only the history of the batch's own posts is read. Ids increase over time, so for a large batch
    with no late posts, Parquet min/max statistics also skip the older data entirely.
    """
    new_records = records.distinct()
    if batch_id:
        post_ids = batch.select("post_id").distinct()
        post_ids = snapshot(post_ids, low=F.min("post_id"), high=F.max("post_id"))
        in_range = F.col("post_id").between(
            post_ids.totals["low"], post_ids.totals["high"]
        )
        history = seen.rows_for(post_ids, before=batch_id).filter(in_range)
        # Avoid an anti join: Spark would push it below the distinct and shuffle every duplicate.
        flagged = new_records.join(
            history.withColumn("seen", F.lit(True)), new_records.columns, "left"
        )
        new_records = flagged.filter(F.col("seen").isNull())
    return seen.commit(new_records, batch_id)


def document_frequency_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``frequencies``: each word's document frequency and the day it first landed."""
    out_dir = out_dir or new_scratch_path(spark, "frequencies")
    seen = LookupTable(spark, f"{out_dir}/seen", "post_id long, word string", "post_id")
    frequencies = UpsertTable(
        spark,
        f"{out_dir}/frequencies",
        "word string, df long, first_day date",
        keys=["word"],
        combine={"df": F.sum, "first_day": F.min},
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        word = F.explode(
            F.array_distinct(tokenize_training_words(F.col("text")))
        ).alias("word")
        post_words = spread(batch).select(
            "post_id", F.to_date("landed_at").alias("day"), word
        )
        new_post_words = deduplicate_across_batches(
            seen, post_words.drop("day"), batch, batch_id
        )
        # A redelivered post is not counted again, but it may have landed on an earlier day.
        combined = new_post_words.unionByName(
            post_words.drop("post_id"), allowMissingColumns=True
        )
        updates = combined.groupBy("word").agg(
            F.count("post_id").alias("df"), F.min("day").alias("first_day")
        )
        frequencies.commit(updates, batch_id)

    run(
        stream_table(spark, data_dir, "posts", pace.files_per_batch),
        process_batch,
        out_dir,
        pace,
    )
    return frequencies.read()


def cluster_hourly_volume_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``volumes``: the number of distinct posts per cluster and hour of creation."""
    out_dir = out_dir or new_scratch_path(spark, "volumes")
    classifier = Classifier(read_published_model(spark, data_dir)).load()
    group_keys = ["post_day", "post_hour", "cluster_id"]
    key_schema = "post_day date, post_hour int, cluster_id long"
    seen = LookupTable(
        spark, f"{out_dir}/seen", f"post_id long, {key_schema}", "post_id"
    )
    volumes = UpsertTable(
        spark,
        f"{out_dir}/volumes",
        f"{key_schema}, n_posts long",
        group_keys,
        {"n_posts": F.sum},
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        dedup_keys = ["post_id", "post_day", "post_hour", "wording"]
        dated_posts = batch.dropna(subset="created_at").select(
            "post_id",
            F.to_date("created_at").alias("post_day"),
            F.hour("created_at").alias("post_hour"),
            F.xxhash64("text").alias("wording"),
            "text",
        )
        classified = classifier.classify(
            dated_posts.dropDuplicates(dedup_keys), dedup_keys
        )
        assignments = classified.filter(F.col("status") == "ok").select(
            "post_id", *group_keys
        )
        new_assignments = deduplicate_across_batches(seen, assignments, batch, batch_id)
        volumes.commit(
            new_assignments.groupBy(*group_keys).agg(F.count("*").alias("n_posts")),
            batch_id,
        )

    run(
        stream_table(spark, data_dir, "posts", pace.files_per_batch),
        process_batch,
        out_dir,
        pace,
    )
    return volumes.read()
