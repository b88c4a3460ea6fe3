"""Versioned tables that support key lookups without a full scan.

Each part is bucketed by the leading bits of the key hash, using enough bits to keep buckets small.
A lookup skips data at three levels:

1. Partition pruning: only the bucket folders for its keys are read. The others aren't even listed.
2. A Bloom filter on the hash lets Parquet skip files that contain none of the keys.
3. Rows are sorted by hash, so Parquet's page index skips pages without the keys. If they were sorted
   by key, every file would have a page whose min/max range covers any key from another bucket.

The last two require pushing the hashes down as literals, so they apply to at most
``MAX_PUSHED_KEYS`` keys, which are split by bucket across several scans. Each key then costs about
one page per part. In larger lookups, each key costs at most one bucket. Neither cost grows with the
table's row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.layout import filter_by_keys
from topicloom.sources import files
from topicloom.sources.versioned import AppendTable, Part, new_part_path
from topicloom.workspace import SizedDataFrame, scratch_scope, snapshot

HASH_COLUMN = "key_hash"
# Marks a part in which every bucket has a folder, so lookups can skip per-bucket existence checks.
NO_EMPTY_BUCKET_MARKER = "_NO_EMPTY_BUCKET"
BUCKET_BYTES_CONF_KEY = "spark.topicloom.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 * 1024 * 1024
# Limits the number of folders per part, and therefore the bucket IDs that a lookup collects.
MAX_BUCKET_BITS = 20
MAX_PUSHED_KEYS = 5000
KEYS_PER_SCAN = 200
# Reading up to this many rows per key is faster than planning several scans.
CHEAP_ROWS_PER_KEY = 4096
# Spark pushes longer IN lists to Parquet as a set, which the page index treats as a min/max range.
KEYS_PER_IN_LIST = 10
# Each file is tested against every key in a scan, so the per-key false positive rate must be low.
BLOOM_FILTER_FPP = 0.0005
PAGE_ROWS = 256
PAGE_BYTES = 64 * 1024


class LookupTable(AppendTable):
    """An ``AppendTable`` optimized for lookups by ``key``, which doesn't have to be unique.

    If rows from different commits can duplicate or supersede each other, pass a ``settle`` function
    to deduplicate them. It must handle each key independently, and is applied on read and during
    compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        settle: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, folder, schema)
        self.key = key
        self.settle = settle

    def rows_for(self, keys: SizedDataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose key appears in the same-named column of ``keys``."""
        paths = self._paths(before)
        if not (paths and keys.rows):
            return self.empty
        # Cast to the table's key type, since equal numbers of different types hash differently.
        keys = keys.select(F.col(self.key).cast(self.empty.schema[self.key].dataType))
        pruned_scan = (
            self._pages_of if _should_push_down_keys(keys, paths) else self._buckets_of
        )
        rows = pruned_scan(
            keys.frame.dropna().select(F.xxhash64(self.key).alias(HASH_COLUMN)), paths
        )
        return self._settled(
            filter_by_keys(rows, keys).select(*self.empty.columns), paths
        )

    def _pages_of(self, hashes: DataFrame, paths: list[str]) -> DataFrame:
        bucket_hash_pairs = hashes.select(
            _bucket_id(max(map(_parse_bucket_bits, paths))), HASH_COLUMN
        ).collect()
        scans = []
        for chunk in _chunked(sorted(set(bucket_hash_pairs)), KEYS_PER_SCAN):
            buckets, chunk_hashes = zip(*chunk)
            if folders := self._folders(paths, buckets):
                reader = self.spark.read.schema(
                    f"{self.empty.schema.toDDL()}, {HASH_COLUMN} long"
                )
                rows = reader.parquet(*folders, recursiveFileLookup=True)
                scans.append(rows.filter(_build_hash_predicate(chunk_hashes)))
        return reduce(DataFrame.union, scans) if scans else self.empty

    def _buckets_of(self, hashes: DataFrame, paths: list[str]) -> DataFrame:
        if max_bits := max(map(_parse_bucket_bits, paths)):
            buckets = (
                hashes.select(_bucket_id(max_bits)).distinct().toArrow()[0].to_pylist()
            )
            paths = self._folders(paths, buckets)
        return self._scan(*paths)

    def _folders(self, paths: list[str], buckets: Sequence[int]) -> list[str]:
        """Return each part's matching bucket folders, or the whole part if most buckets match.

        ``buckets`` holds the bucket IDs of the part with the most bucket bits.
        """
        max_bits = max(map(_parse_bucket_bits, paths))
        folders = []
        for path in paths:
            part_buckets = {
                bucket >> (max_bits - _parse_bucket_bits(path)) for bucket in buckets
            }
            if 2 * len(part_buckets) > 2 ** _parse_bucket_bits(path):
                folders.append(path)
            else:
                bucket_dirs = (
                    f"{path}/bucket={bucket}" for bucket in sorted(part_buckets)
                )
                has_all_buckets = files.exists(
                    self.spark, f"{path}/{NO_EMPTY_BUCKET_MARKER}"
                )
                folders += [
                    folder
                    for folder in bucket_dirs
                    if has_all_buckets or files.exists(self.spark, folder)
                ]
        return folders

    @scratch_scope()
    def _write(self, rows: DataFrame, first: int, last: int) -> Part:
        materialized = snapshot(rows)
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_CONF_KEY, str(DEFAULT_BUCKET_BYTES))
        )
        bits = min((materialized.size // bucket_bytes).bit_length(), MAX_BUCKET_BITS)
        part = Part(
            first,
            last,
            f"{new_part_path(self.folder, first, last)}-{materialized.rows}-{bits}",
        )
        options = {
            files.MARK_SUCCESS_CONF_KEY: "true",
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.page.size": PAGE_BYTES,
            f"parquet.enable.dictionary#{HASH_COLUMN}": "false",
            f"parquet.bloom.filter.enabled#{HASH_COLUMN}": "true",
            f"parquet.bloom.filter.expected.ndv#{HASH_COLUMN}": math.ceil(
                (materialized.rows + 1) / 2**bits
            ),
            f"parquet.bloom.filter.fpp#{HASH_COLUMN}": BLOOM_FILTER_FPP,
        }
        hashed = materialized.frame.withColumn(HASH_COLUMN, F.xxhash64(self.key))
        bucketed = hashed.withColumn("bucket", _bucket_id(bits))
        # Unlike repartition, rebalance splits a bucket skewed by a hot key across several tasks.
        partitioned = (
            bucketed.hint("rebalance", "bucket") if bits else bucketed.coalesce(1)
        )
        writer = partitioned.sortWithinPartitions("bucket", HASH_COLUMN).write.options(
            **options
        )
        writer.partitionBy("bucket").parquet(part.path)
        if bits and files.count_folders(self.spark, part.path) == 2**bits:
            files.write_text(self.spark, f"{part.path}/{NO_EMPTY_BUCKET_MARKER}", "")
        return part

    def _weight(self, part: Part) -> int:
        return _parse_row_count(part.path)

    def _rows(self, paths: list[str]) -> DataFrame:
        return self._settled(self._scan(*paths), paths)

    def _settled(self, rows: DataFrame, paths: list[str]) -> DataFrame:
        return (
            self.settle(rows).select(*rows.columns)
            if self.settle and len(paths) > 1
            else rows
        )


def keep_latest_by(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``settle`` function that keeps the row with the highest ``version`` per key."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        # Aggregate each column separately so that Spark can prune unused columns.
        latest_values = (
            F.max_by(name, "version").alias(name) for name in rows.drop(key).columns
        )
        return rows.groupBy(key).agg(*latest_values)

    return deduplicate


def _should_push_down_keys(keys: SizedDataFrame, paths: list[str]) -> bool:
    pushdown_threshold = max(
        KEYS_PER_SCAN, sum(map(_parse_row_count, paths)) // CHEAP_ROWS_PER_KEY
    )
    return keys.rows <= min(pushdown_threshold, MAX_PUSHED_KEYS)


def _parse_row_count(path: str) -> int:
    return int(path.split("-")[-2])


def _parse_bucket_bits(path: str) -> int:
    return int(path.split("-")[-1])


def _bucket_id(bits: int) -> Column:
    return F.shiftrightunsigned(HASH_COLUMN, 64 - bits) if bits else F.lit(0)


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    in_lists = (
        ", ".join(f"{value}L" for value in chunk)
        for chunk in _chunked(hashes, KEYS_PER_IN_LIST)
    )
    return " OR ".join(f"{HASH_COLUMN} IN ({in_list})" for in_list in in_lists)


def _chunked(values: Sequence, chunk_size: int) -> Iterator[Sequence]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )
