"""Top-N ranking, sequential ids and deterministic sampling without a single-partition full sort."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.workspace import SizedDataFrame, snapshot

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 2**33


def top_per_group(
    df: DataFrame, group_col: str, order_by: list[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark limits each input partition to ``n`` rows per group before the shuffle, so large groups
    don't cause task skew.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top(df: DataFrame, order_by: list[Column], n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. The limit is applied before the ranking window."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def draw(
    df: DataFrame, n_rows: int, key: str, sample_size: int, seed: int, rank_col: str
) -> DataFrame:
    """Uniformly sample ``sample_size`` of the ``n_rows`` rows, regardless of order or partitioning.

    Rows are selected in order of their key's hash. Hashes too high to be selected are filtered out
    first; the probability that fewer than ``sample_size`` rows pass the filter is below 1e-40.
    """
    key_hash = F.xxhash64(key, F.lit(seed))
    fraction = (2 * sample_size + 200) / max(n_rows, 1)
    if fraction < 1:
        df = df.filter(key_hash < int(fraction * 2**64) - 2**63)
    return top(df, [key_hash, F.col(key)], sample_size, rank_col)


def with_sequential_index(df: DataFrame, key: str, output_col: str) -> SizedDataFrame:
    """Add a consecutive zero-based index, ordered by a unique key.

    Each range partition is numbered independently, then offset by the preceding partitions' sizes.
    """
    partitioned = df.repartitionByRange(key).sortWithinPartitions(key)
    local_index = F.monotonically_increasing_id() % ROWS_PER_PARTITION
    materialized = snapshot(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), output_col: local_index}
        )
    )
    return _add_partition_offsets(
        materialized, materialized.frame, F.count("*"), output_col
    )


def with_prefix_sum(
    df: DataFrame, order_by: list[str], value_col: str, output_col: str
) -> SizedDataFrame:
    """Add the exclusive prefix sum of ``value_col``, range-partitioned as in ``with_sequential_index``.

    The ``order_by`` columns must uniquely identify each row. The result's ``total`` is the overall sum.
    """
    materialized = snapshot(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - F.col(value_col)
    return _add_partition_offsets(
        materialized,
        materialized.frame.withColumn(output_col, local_sum),
        F.sum(value_col),
        output_col,
    )


def _add_partition_offsets(
    materialized: SizedDataFrame, df: DataFrame, size_agg: Column, output_col: str
) -> SizedDataFrame:
    sizes = dict(materialized.frame.groupBy("_range").agg(size_agg).collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<long>")[
        F.col("_range")
    ]
    shifted = df.withColumn(output_col, offset + F.col(output_col)).drop("_range")
    return SizedDataFrame(
        shifted, materialized.rows, materialized.size, {"total": sum(sizes.values())}
    )
