"""Prefix sums and range lookups that avoid processing a whole group in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000
MIN_BUCKET_BITS = 6


def with_group_prefix_sum(
    df: DataFrame,
    n_rows: int,
    value: Column,
    key: str,
    group: str,
    rank: str | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group.

    Rows are ordered by ``rank``, which should have low cardinality, and then by a deterministic
    hash of their unique ``key``. Each group is split into buckets by the leading bits of that hash,
    with the number of bits scaled to ``n_rows``. Each bucket is summed independently and then
    offset by the totals of the preceding buckets.
    """
    bits = max(MIN_BUCKET_BITS, (n_rows // ROWS_PER_BUCKET).bit_length())
    bucket_cols = [group, *([rank] if rank else []), "_lane"]
    # Salt the hash, or groups that were derived from the same hash order would fill few buckets.
    key_hash = F.xxhash64(key, F.lit(group))
    df = df.withColumns({"_lane": F.shiftright(key_hash, 64 - bits), "_value": value})

    def exclusive_prefix_sum(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_value").over(running_window) - F.col("_value")

    bucket_totals = df.groupBy(*bucket_cols).agg(F.sum("_value").alias("_value"))
    offset = exclusive_prefix_sum(Window.partitionBy(group).orderBy(*bucket_cols[1:]))
    local_sum = exclusive_prefix_sum(
        Window.partitionBy(*bucket_cols).orderBy(key_hash, key)
    )
    with_offsets = df.join(
        bucket_totals.select(*bucket_cols, offset.alias("_shift")), bucket_cols
    )
    return with_offsets.withColumn("before", F.col("_shift") + local_sum).drop(
        "_lane", "_value", "_shift"
    )


def range_index(starts: Sequence[int], value: Column) -> Column:
    """Binary search ascending ``starts`` for the index of the last one <= ``value``, or 0 if none."""
    starts_array = long_array(starts)
    strides = [1 << power for power in reversed(range(len(starts).bit_length() + 1))]
    return F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(starts_array, idx + stride) <= value, idx + stride
        ).otherwise(idx),
    )


def long_array(values: Sequence[int | None]) -> Column:
    """Build an array literal, passing the values to the JVM in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
