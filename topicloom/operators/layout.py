"""Repartitioning helpers and skew-tolerant joins that balance load across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from topicloom.functions.names import named, unique_column_name
from topicloom.workspace import SizedDataFrame, get_broadcast_limit, snapshot

# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the result.
SAMPLE_FRACTION = 0.01
# Target text size per partition. Counting and ranking its words takes roughly a few hundred MB.
PORTION_BYTES = 8 * 1024 * 1024
# Broadcast threshold for a lookup table that grows with the other side of the join.
PEER_BROADCAST_BYTES = 4 * 1024 * 1024


class KeyCounts(NamedTuple):
    """The ``count`` per join key and the total count. Only relative frequencies matter."""

    counts: DataFrame
    total: int


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that has too few files to use every core.

    An input with more splits than cores, which includes any large input, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def repartition_by_size(texts: DataFrame, key: str, size_bytes: int) -> DataFrame:
    """Repartition texts by key into partitions of at most roughly ``PORTION_BYTES``.

    ``size_bytes`` is an upper bound on their total size. Spark sizes partitions by the compressed
    texts, which grow many times larger once exploded to one row per word.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(
        max(parallelism, math.ceil(size_bytes / PORTION_BYTES)), key
    )


def join_lookup(
    rows: DataFrame,
    lookup: SizedDataFrame,
    on: list[str],
    how: str = "inner",
    uses: KeyCounts | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates key skew in ``rows``.

    The lookup is broadcast if its measured size allows. Otherwise both sides are shuffled, and
    each hot key is salted across a number of tasks proportional to its frequency. Frequencies come
    from ``uses``; if it is omitted, ``rows`` is evaluated an extra time to sample them. Helper
    columns never collide with input column names.
    """
    if lookup.fits_broadcast:
        return rows.join(F.broadcast(lookup.frame), on, how)
    return _join_salted(rows, lookup, on, how, uses)


def join_similar_size(
    rows: DataFrame,
    lookup: SizedDataFrame,
    on: list[str],
    how: str = "inner",
    uses: KeyCounts | None = None,
) -> DataFrame:
    """Join like ``join_lookup``, for a single-use lookup similar in size to ``rows``.

    Broadcasting would save little and route the whole lookup through the driver, so it is limited
    to ``PEER_BROADCAST_BYTES``.
    """
    join_fn = join_lookup if lookup.size <= PEER_BROADCAST_BYTES else _join_salted
    return join_fn(rows, lookup, on, how, uses)


def _join_salted(
    rows: DataFrame,
    lookup: SizedDataFrame,
    on: list[str],
    how: str,
    uses: KeyCounts | None,
) -> DataFrame:
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, rows, lookup.frame)
        for name in ("_key", "_salts", "_salt")
    )
    hot_keys = _find_hot_keys(
        uses or count_keys(sample_for_skew(rows), on), on, num_partitions
    ).toDF(hash_col, num_salts_col)

    def with_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined = df.withColumn(hash_col, F.xxhash64(*on)).join(
            F.broadcast(hot_keys), hash_col, "left"
        )
        return joined.withColumn(
            salt_col, salt_fn(F.coalesce(num_salts_col, F.lit(1)))
        ).drop(hash_col, num_salts_col)

    # Salts must be deterministic across task retries, so floating-point columns are not hashed.
    stable_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    salted = with_salt(
        rows, lambda num_salts: F.pmod(F.xxhash64(*map(named, stable_cols)), num_salts)
    )
    replicated = with_salt(
        lookup.frame, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if lookup.size <= num_partitions * get_broadcast_limit(spark):
        # Each lookup partition fits in task memory, so a shuffle hash join avoids sorting the rows.
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def count_keys(rows: DataFrame, on: list[str]) -> KeyCounts:
    """Count the rows per join key."""
    counts = snapshot(rows.groupBy(*on).count(), total=F.sum("count"))
    return KeyCounts(counts.frame, counts.totals["total"] or 0)


def _find_hot_keys(uses: KeyCounts, on: list[str], num_partitions: int) -> DataFrame:
    """Return the hash and salt count of each key that exceeds a quarter of an average partition.

    There are at most ``4 * num_partitions`` such keys.
    """
    num_salts = F.ceil(F.col("count") * 4 * num_partitions / (uses.total or 1)).alias(
        "_salts"
    )
    hot_keys = uses.counts.select(F.xxhash64(*on).alias("_key"), num_salts).filter(
        F.col("_salts") > 1
    )
    return hot_keys.groupBy("_key").agg(F.max("_salts").alias("_salts"))


def join_skewed(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that lets adaptive query execution (AQE) split hot keys in ``rows``.

    AQE handles skew only if both sides come directly from a shuffle, which Spark skips for a side
    just grouped by the join key. Recomputing the key hides that partitioning and forces a shuffle.
    """
    return rows.join(other.withColumn(key, F.least(key, key)), key, how)


def filter_by_keys(df: DataFrame, keys: SizedDataFrame) -> DataFrame:
    """Semi-join a large table to a small set of keys, on all columns of ``keys``.

    The table is not scanned if ``keys`` is empty, and not shuffled if ``keys`` can be broadcast.
    """
    if not keys.rows:
        return df.limit(0)
    keys_df = F.broadcast(keys.frame) if keys.fits_broadcast else keys.frame
    return df.join(keys_df, keys.frame.columns, "semi")


def with_group_size(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count of each row's key, without shuffling a whole group to one task."""
    duplicate_counts = (
        rows.groupBy(key)
        .agg(F.count("*").alias(output_col))
        .filter(F.col(output_col) > 1)
    )
    with_counts = join_lookup(rows, snapshot(duplicate_counts), [key], "left")
    return with_counts.fillna({output_col: 1}).select(*rows.columns, output_col)
