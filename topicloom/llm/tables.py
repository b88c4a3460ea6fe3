"""Readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.llm.batches import configure_arrow_batch_size
from topicloom.sources import files

# Approximate minimum input size of a Spark scan task, regardless of how many cores are idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, partition_key: str | None = None
) -> DataFrame:
    """Read ``NAME.parquet`` at the start of a job and configure the session's Arrow batch size.

    A table too small to use every core is repartitioned by ``partition_key``, if one is given.
    """
    configure_arrow_batch_size(spark)
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        partition_key
        and files.get_size_bytes(spark, path) < parallelism * MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism, partition_key)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_corpus(spark, data_dir, "documents", "doc_id")
