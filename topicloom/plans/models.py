"""Jobs that validate, publish, shard and compare model generations."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.descriptions import entries_with_words
from topicloom.operators.nearest import (
    Centers,
    center_lengths,
    reduce_to_nearest,
    normalize_centers,
)
from topicloom.operators.shards import parse_centroid_ids, get_worker_assignments
from topicloom.sources.models import (
    MODEL_TABLES,
    cluster_id_lines,
    list_generations,
    read_latest_models,
    read_generation,
)
from topicloom.sources.registry import (
    IncompleteModelError,
    Registry,
    load_serving_model,
)
from topicloom.sources.tables import read_table
from topicloom.workspace import run_concurrently, new_scratch_path, snapshot

# Centers are compared in chunks spanning this many term ids, so no row holds a whole center.
TERMS_PER_CHUNK = 2**16


def model_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each generation before serving: report row counts and unmatched term ids."""
    terms, frequencies, centers = (
        read_table(spark, data_dir, name) for name in MODEL_TABLES
    )

    def count_by_term(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("generation", "term_id").agg(F.count("*").alias(name))

    def count_unmatched(count_col: str, other_col: str):
        return F.sum(F.when(F.col(other_col).isNull(), F.col(count_col)))

    term_counts = (
        count_by_term(terms, "terms")
        .join(count_by_term(frequencies, "freqs"), ["generation", "term_id"], "full")
        .join(count_by_term(centers, "entries"), ["generation", "term_id"], "full")
    )
    term_stats = term_counts.groupBy("generation").agg(
        F.sum("terms").alias("n_terms"),
        F.sum("freqs").alias("n_freqs"),
        count_unmatched("terms", "freqs").alias("terms_without_freq"),
        count_unmatched("freqs", "terms").alias("freqs_without_term"),
        count_unmatched("entries", "terms").alias("entries_without_term"),
    )
    is_zero = F.every(F.col("weight") == 0).alias("is_zero")
    clusters = (
        centers.groupBy("generation", "cluster_id").agg(is_zero).groupBy("generation")
    )
    center_stats = clusters.agg(
        F.count("*").alias("n_centroids"), F.count_if("is_zero").alias("zero_centers")
    )
    return (
        term_stats.join(center_stats, "generation", "left")
        .fillna(0)
        .select(
            "generation",
            "n_terms",
            "n_freqs",
            "n_centroids",
            "terms_without_freq",
            "freqs_without_term",
            "entries_without_term",
            "zero_centers",
            (F.least("n_terms", "n_freqs", "n_centroids") > 0).alias("is_complete"),
        )
    )


def publish_model_generations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish complete generations in order to the registry at ``out_dir``; return its report."""
    registry = Registry(spark, out_dir or new_scratch_path(spark, "registry"))
    for generation in list_generations(read_table(spark, data_dir, "model_terms")):
        with suppress(IncompleteModelError):
            registry.publish(read_generation(spark, data_dir, generation))
    return registry_report(registry)


def registry_report(registry: Registry) -> DataFrame:
    """List published generations with term and centroid counts, null if the slot was reused."""
    spark = registry.spark
    manifests = registry.manifests()
    report = spark.createDataFrame(
        [(m.generation, m.slot, m == manifests[-1], None, None) for m in manifests],
        "generation long, slot int, is_current boolean, n_terms long, n_centroids long",
    )
    for manifest in filter(registry.holds, manifests):
        model = registry.load(manifest)
        generation = F.lit(manifest.generation).alias("generation")
        for name, table in (
            ("n_terms", model.dictionary),
            ("n_centroids", model.cluster_ids),
        ):
            counts = table.select(generation, F.count("*").alias(name))
            report = report.unionByName(counts, allowMissingColumns=True)
    return report.groupBy("generation").agg(
        *(F.max(name).alias(name) for name in report.columns[1:])
    )


def export_centroid_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each generation's cluster ids as text for shard assignment, and return the lines."""
    export_dir = f"{out_dir or new_scratch_path(spark, 'exported')}/center_ids"
    centers = read_table(spark, data_dir, "model_centroids")
    cluster_id_lines(centers, "generation").write.partitionBy("generation").text(
        export_dir
    )
    lines = spark.read.schema("id_line string").text(
        export_dir, recursiveFileLookup=True
    )
    generation = F.regexp_extract("_metadata.file_path", r"=(-?\d+)/[^/]*$", 1)
    return lines.select(
        generation.cast("long").alias("generation"),
        F.substring_index("id_line", "\t", 1).cast("long").alias("cluster_id"),
        "id_line",
    )


def load_worker_shards(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Report the result of each worker load request. A malformed one doesn't affect the others."""
    if registry_dir:
        terms, frequencies, centers = Registry(spark, registry_dir).tables()
    else:
        terms, frequencies, centers = (
            read_table(spark, data_dir, name) for name in MODEL_TABLES
        )
    loads = read_table(spark, data_dir, "model_loads").withColumn(
        "ids", parse_centroid_ids(F.col("centroid_list"))
    )
    requested = loads.select(
        "load_id", "generation", F.explode("ids").alias("cluster_id")
    )
    existing = centers.select("generation", "cluster_id").distinct()
    matched = requested.join(existing, ["generation", "cluster_id"], "semi").groupBy(
        "load_id"
    )
    report = loads.join(
        matched.agg(F.sort_array(F.collect_list("cluster_id")).alias("found")),
        "load_id",
        "left",
    )
    for name, table in (("n_terms", terms), ("n_freqs", frequencies)):
        counts = table.groupBy("generation").agg(F.count("*").alias(name))
        report = report.join(counts, "generation", "left").fillna({name: 0})

    is_valid = F.col("ids").isNotNull()
    loaded_ids = F.coalesce("found", F.array())
    return report.select(
        "load_id",
        "worker_id",
        F.when(is_valid, "loaded").otherwise("error").alias("status"),
        F.when(is_valid, F.col("n_terms")).alias("n_terms"),
        F.when(is_valid, F.col("n_freqs")).alias("n_freqs"),
        F.when(is_valid, F.size(loaded_ids).cast("long")).alias("n_centroids"),
        F.when(is_valid, F.array_join(loaded_ids.cast("array<string>"), " ")).alias(
            "cluster_ids"
        ),
    )


def shard_coverage(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Count the workers serving each center to detect gaps, overlaps and unknown cluster ids."""
    model = load_serving_model(spark, data_dir, registry_dir)
    assignments = get_worker_assignments(
        read_table(spark, data_dir, "model_loads"), model.generation
    )
    worker_counts = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("n_workers")
    )
    clusters = model.cluster_ids.withColumn("exists", F.lit(True))
    status = (
        F.when(F.col("exists").isNull(), "unknown")
        .when(F.col("n_workers") == 0, "unserved")
        .when(F.col("n_workers") == 1, "ok")
        .otherwise("overlap")
    )
    coverage = clusters.join(worker_counts, "cluster_id", "full").fillna(
        {"n_workers": 0}
    )
    return coverage.select("cluster_id", "n_workers", status.alias("status"))


def match_clusters_across_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each latest-generation cluster to its nearest predecessor, aligning terms by word."""
    new_model, old_model = read_latest_models(spark, data_dir, 2)
    new_entries, old_entries = run_concurrently(
        spark,
        lambda: snapshot(entries_with_words(new_model).dropna(subset="word")),
        lambda: snapshot(entries_with_words(old_model).dropna(subset="word")),
    )
    word_weights = new_entries.frame.drop("term_id")
    normalized = normalize_centers(word_weights, center_lengths(word_weights))
    remapped = normalized.join(
        old_entries.frame.select("word", "term_id").distinct(), "word"
    )
    chunk_id = F.floor(F.col("term_id") / TERMS_PER_CHUNK).alias("piece")
    entries = F.collect_list(F.struct("term_id", "weight"))
    chunks = remapped.groupBy(F.col("cluster_id").alias("new_id"), chunk_id).agg(
        entries["term_id"].alias("term_ids"), entries["weight"].alias("weights")
    )
    dot_products = Centers(old_entries).similar(chunks, ["new_id", "piece"], above=0.0)
    pairs = dot_products.groupBy("new_id", "cluster_id").agg(
        F.sum("similarity").alias("similarity")
    )
    matches = reduce_to_nearest(pairs, ["new_id"]).filter(F.col("distance") < 1)
    return new_model.cluster_ids.join(
        matches.toDF("cluster_id", "previous_cluster_id", "distance"),
        "cluster_id",
        "left",
    )
