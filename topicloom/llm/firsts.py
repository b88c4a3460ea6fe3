"""Skew-tolerant lookup of the minimum id for each duplicated key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.workspace import snapshot

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 1 << 16


def find_duplicates_with_min_id(rows: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` has more than one distinct ``id``, with the minimum as ``first``.

    Keys are counted before the join. Hot keys use a broadcast join so their rows are not shuffled,
    and only the remaining keys use a shuffle join. Null keys never match, and null ids do not count
    as distinct ids. ``rows`` is scanned three times, so it should be materialized.
    """
    key_stats = rows.groupBy(key).agg(F.min("id"), F.max("id"), F.count("*"))
    key_stats = key_stats.toDF(key, "first", "last", "uses").filter(
        F.col("first") < F.col("last")
    )
    duplicate_keys = snapshot(key_stats.drop("last"), uses=F.sum("uses"))
    is_hot = F.col("uses") > (duplicate_keys.totals["uses"] or 0) // MAX_HOT_KEYS
    hot_keys = F.broadcast(duplicate_keys.frame.filter(is_hot).drop("uses"))
    cold_rows = rows.join(hot_keys, key, "left_anti").join(
        duplicate_keys.frame.filter(~is_hot).drop("uses"), key
    )
    return rows.join(hot_keys, key).unionByName(cold_rows)
