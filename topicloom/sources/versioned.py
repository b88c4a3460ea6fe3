"""Versioned Parquet tables with atomic, numbered commits.

Each commit is a subfolder (a part) containing only new or changed rows, so its cost scales with the
change rather than the table size. A commit becomes visible once its ``_SUCCESS`` marker exists, and
committing the same version again is a no-op. A stream that uses the micro-batch ID as the version
therefore gets exactly-once writes.

Consecutive commits are compacted into new parts so that reads only scan a few of them. A part much
larger than the rest of its group is skipped, so small commits never rewrite a large history.

Only the latest versions are retained. A part is superseded once it is covered by a compacted part
older than every retained version, since no reader of a retained version can then have opened it.
Parts are only deleted after that point, so a failure at any step loses no data. Nothing is
overwritten. A table supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.layout import filter_by_keys
from topicloom.sources import files
from topicloom.workspace import save, snapshot

# Tiered compaction fan-in: every N commits are compacted, then every N of those results, and so on.
MERGE_FACTOR = 16
# A part is excluded from a compaction if it exceeds this fraction of the total weight.
MAX_COMPACTION_SHARE = 0.8
KEPT_VERSIONS = 16


class VersionExpiredError(LookupError):
    """Raised when reading a version that is outside the retention window."""


class RetentionPolicy(NamedTuple):
    """The number of recent versions that stay readable, and the number of parts per compaction."""

    kept_versions: int
    merge_factor: int


class Part(NamedTuple):
    """A subfolder containing versions ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str


def new_part_path(folder: str, first: int, last: int) -> str:
    """Return a unique path for an attempt to write the given version range."""
    return f"{folder}/{first:010d}-{last:010d}-{uuid.uuid4().hex}"


def list_complete_parts(
    spark: SparkSession, folder: str, before: int | None = None
) -> list[Part]:
    """Return the fewest complete parts covering all versions (below ``before``), oldest first."""
    return _select_covering_parts(spark, _list_part_attempts(spark, folder), before)


def _select_covering_parts(
    spark: SparkSession, attempts: list[Part], before: int | None
) -> list[Part]:
    selected = []
    for part in sorted(attempts, key=lambda part: (-part.last, part.first)):
        if (before is None or part.last < before) and files.is_complete(
            spark, part.path
        ):
            selected.append(part)
            before = part.first
    return selected[::-1]


def _list_part_attempts(spark: SparkSession, folder: str) -> list[Part]:
    names = files.list_names(spark, folder)
    return [Part(*map(int, name.split("-")[:2]), f"{folder}/{name}") for name in names]


def plan_compaction(
    parts: list[Part], weight: Callable[[Part], int]
) -> list[list[Part]]:
    """Group consecutive parts for compaction, splitting at and excluding oversized parts.

    Each split leaves under a fifth of the weight, so the number of uncompacted parts is
    logarithmic.
    """
    if len(parts) < 2:
        return []
    largest = max(parts, key=weight)
    if weight(largest) <= MAX_COMPACTION_SHARE * sum(map(weight, parts)):
        return [parts]
    split_index = parts.index(largest)
    return plan_compaction(parts[:split_index], weight) + plan_compaction(
        parts[split_index + 1 :], weight
    )


class AppendTable:
    """An append-only versioned table.

    An instance only deletes superseded parts that it wrote itself. ``leftovers`` lists those from
    earlier runs so that the folder's owner can clean them up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        retention: RetentionPolicy | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.retention = retention or RetentionPolicy(KEPT_VERSIONS, MERGE_FACTOR)
        if self.retention.kept_versions < 1 or self.retention.merge_factor < 2:
            raise ValueError(
                "a table keeps at least one version, and merges at least two parts"
            )
        self.empty = spark.createDataFrame([], schema).limit(0)
        self._written: int | None = None
        self._live: list[Part] = []
        self._made: list[Part] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's latest state, or its state just prior to version ``before``.

        Raises ``VersionExpiredError`` if that state is no longer retained.
        """
        return self._rows(self._paths(before))

    def newest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(
            (part.last for part in list_complete_parts(self.spark, self.folder)),
            default=None,
        )

    def commit(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``rows`` as ``version`` (the next by default) and return that version's rows."""
        parts = self._parts(version)
        if version is None:
            version = max(
                (
                    part.last + 1
                    for part in _select_covering_parts(self.spark, parts, None)
                ),
                default=0,
            )
        for first, last, path in parts:
            if first == last == version and files.is_complete(self.spark, path):
                return self._scan(path)
        live_parts = [
            *_select_covering_parts(self.spark, parts, version),
            self._add_part(rows, version, version),
        ]
        compaction_span = 1
        while (version + 1) % (compaction_span * self.retention.merge_factor) == 0:
            compaction_span *= self.retention.merge_factor
        self._written, self._live = version, live_parts + self._merge(
            live_parts, since=version + 1 - compaction_span
        )
        self._remove_superseded(oldest_kept=version + 1 - self.retention.kept_versions)
        return self._scan(live_parts[-1].path)

    def leftovers(self) -> list[str]:
        """List superseded or incomplete parts from earlier runs that no retained version needs."""
        oldest_kept = (self.newest_version() or 0) + 1 - self.retention.kept_versions
        old_parts = [
            part
            for part in _list_part_attempts(self.spark, self.folder)
            if part.last < oldest_kept
        ]
        required_parts = _select_covering_parts(self.spark, old_parts, None)
        return [part.path for part in old_parts if part not in required_parts]

    def _parts(self, version: int | None) -> list[Part]:
        """Return the candidate parts for reading or writing ``version``.

        A stream continues from the version it last wrote, so it can use the cached parts instead
        of listing the folder.
        """
        if self._written is not None and version in (self._written, self._written + 1):
            return self._live
        return _list_part_attempts(self.spark, self.folder)

    def _paths(self, before: int | None) -> list[str]:
        parts = self._parts(before)
        current_parts = _select_covering_parts(self.spark, parts, None)
        if before is None or not current_parts or before > current_parts[-1].last:
            return [part.path for part in current_parts]
        selected = _select_covering_parts(self.spark, parts, before)
        is_retained = current_parts[-1].last - before + 1 < self.retention.kept_versions
        if _count_versions(selected, before) < _count_versions(
            current_parts, before
        ) or (selected and not is_retained):
            raise VersionExpiredError(f"that version of {self.folder} has been removed")
        return [part.path for part in selected]

    def _merge(self, parts: list[Part], since: int) -> list[Part]:
        """Compact parts from version ``since`` on, skipping oversized ones; return new parts."""
        parts = [part for part in parts if part.first >= since]
        return [
            self._add_part(
                self._rows([part.path for part in group]),
                group[0].first,
                group[-1].last,
            )
            for group in plan_compaction(parts, cache(self._weight))
        ]

    def _weight(self, part: Part) -> int:
        """Estimate the cost of rewriting a part, relative to the table's other parts."""
        return files.get_size_bytes(self.spark, part.path)

    def _add_part(self, rows: DataFrame, first: int, last: int) -> Part:
        self._made.append(self._write(rows.to(self.empty.schema), first, last))
        return self._made[-1]

    def _remove_superseded(self, oldest_kept: int) -> None:
        old_parts = [part for part in self._made if part.last < oldest_kept]
        for part in old_parts:
            if any(
                other != part and other.first <= part.first and part.last <= other.last
                for other in old_parts
            ):
                # Delete the success marker first so a partially deleted part never looks complete.
                files.remove(self.spark, f"{part.path}/{files.SUCCESS_MARKER}")
                files.remove(self.spark, part.path)
                self._made.remove(part)

    def _write(self, rows: DataFrame, first: int, last: int) -> Part:
        part = Part(first, last, new_part_path(self.folder, first, last))
        save(rows, part.path)
        return part

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.empty.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths) if paths else self.empty

    def _rows(self, paths: list[str]) -> DataFrame:
        return self._scan(*paths)


def _count_versions(parts: list[Part], before: int) -> int:
    return sum(len(range(part.first, min(part.last + 1, before))) for part in parts)


class UpsertTable(AppendTable):
    """A versioned table with one row per non-null key, where each commit is an upsert.

    Keys must be unique within a commit. New rows replace existing rows with the same key, unless
    ``combine`` maps every non-key column to an aggregate function, in which case the rows are
    aggregated (e.g. summing counts).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: list[str],
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        retention: RetentionPolicy | None = None,
    ):
        super().__init__(spark, folder, schema, retention)
        self.keys = keys
        self.combine = combine

    def rows_for(
        self, keys: DataFrame, predicate: Column, before: int | None = None
    ) -> DataFrame:
        """Return the rows of ``read`` matching ``keys``, all of which must satisfy ``predicate``.

        Scans only the key columns to find which keys exist, then merges just the rows for those.
        """
        paths = self._paths(before)
        stored_keys = self._scan(*paths).select(*self.keys).filter(predicate)
        matched_keys = snapshot(
            keys.select(*self.keys).join(stored_keys, self.keys, "semi")
        )
        return self._merged(
            paths,
            lambda *part_paths: filter_by_keys(
                self._scan(*part_paths).filter(predicate), matched_keys
            ),
        )

    def _rows(self, paths: list[str]) -> DataFrame:
        return self._merged(paths, self._scan)

    def _merged(self, paths: list[str], scan: Callable[..., DataFrame]) -> DataFrame:
        if len(paths) < 2:
            return scan(*paths)
        # The oldest part is usually by far the largest, so its unchanged rows skip the aggregation.
        base, changes = scan(paths[0]), scan(*paths[1:])
        changed_keys = changes.select(*self.keys)
        if self.combine:
            rows = base.join(changed_keys, self.keys, "semi").unionByName(changes)
            agg_exprs = [
                aggregate(name).alias(name) for name, aggregate in self.combine.items()
            ]
        else:
            ordered_changes = [
                scan(path).withColumn("_order", F.lit(index))
                for index, path in enumerate(paths[1:])
            ]
            rows = reduce(DataFrame.union, ordered_changes)
            value_columns = [name for name in base.columns if name not in self.keys]
            agg_exprs = [F.max_by(name, "_order").alias(name) for name in value_columns]
        merged = rows.groupBy(*self.keys).agg(*agg_exprs)
        return (
            base.join(changed_keys, self.keys, "anti")
            .unionByName(merged)
            .select(*base.columns)
        )
