"""End-to-end job that trains a model on raw landed lines and serves requests with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.descriptions import descriptions, entries_with_words
from topicloom.operators.kmeans import KMeansSettings
from topicloom.plans.ingestion import read_landed_lines
from topicloom.plans.training import current_assignments, retrain
from topicloom.sources import files, landing
from topicloom.sources.registry import Registry
from topicloom.sources.tables import read_table
from topicloom.streaming.classification import classify_request_stream
from topicloom.streaming.runner import Pace
from topicloom.workspace import new_scratch_path

SERVING_OUTPUT_SCHEMA = "kind string, item_id long, word string, status string, cluster_id long, score double"


def retrain_and_serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: KMeansSettings = KMeansSettings(),
    trigger: Pace = Pace(),
    analyser: str = "serving",
) -> DataFrame:
    """Retrain and publish a model, then describe clusters and serve requests using only that model.

    Writes the ``registry`` and each generation's ``descriptions`` and ``replies`` to ``out_dir``.
    A rerun retrains only if the input lines or training settings changed, and otherwise resumes
    serving. Returns one row per ``centre`` entry, training ``post`` and ``reply``.
    """
    out_dir = out_dir or new_scratch_path(spark, "served")
    registry = Registry(spark, f"{out_dir}/registry")
    _retrain_if_changed(data_dir, registry, settings, analyser)
    result = spark.createDataFrame([], SERVING_OUTPUT_SCHEMA)
    if not registry.current():
        return result

    model = registry.current_model()
    generation_dir = f"{out_dir}/generation-{model.generation}"
    landing.deliver(
        descriptions(model).selectExpr("json AS raw_line"),
        generation_dir,
        "descriptions",
    )
    replies = classify_request_stream(
        spark, data_dir, generation_dir, trigger, registry.folder
    )

    def to_output_rows(
        kind: str, df: DataFrame, id_col: str, score_col: str, *extra_cols: str | Column
    ):
        common_cols = (
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("item_id"),
            F.col(score_col).alias("score"),
        )
        return df.select(*common_cols, "cluster_id", *extra_cols)

    entries = entries_with_words(model).filter(F.col("weight") > 0)
    empty_word = F.lit("").alias("word")
    for rows in (
        to_output_rows("centre", entries, "cluster_id", "weight", "word"),
        to_output_rows(
            "post", current_assignments(registry), "post_id", "distance", empty_word
        ),
        to_output_rows("reply", replies, "request_id", "score", empty_word, "status"),
    ):
        result = result.unionByName(rows, allowMissingColumns=True)
    return result


def _retrain_if_changed(
    data_dir: str, registry: Registry, settings: KMeansSettings, analyser: str
) -> None:
    """Retrain unless the current model was trained with the same input, settings and analyser."""
    spark = registry.spark
    marker_path = f"{registry.folder}/_TRAINED_ON"
    digest = F.sum(F.xxhash64("raw_line").cast("decimal(28)"))
    fingerprint = (
        read_table(spark, data_dir, "post_lines").agg(digest).first()[0],
        settings,
        analyser,
    )
    saved_marker = (
        files.read_text(spark, marker_path)
        if files.exists(spark, marker_path)
        else None
    )
    if saved_marker != repr((fingerprint, registry.current())):
        retrain(read_landed_lines(spark, data_dir), registry, settings, analyser)
        files.write_text(spark, marker_path, repr((fingerprint, registry.current())))
