"""Intermediate results on shared storage, and the size checks that guard broadcasts.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``, so losing an executor costs
only its running tasks. Rows and bytes are counted during the write, without a second pass.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from topicloom.sources import files

BROADCAST_BYTES_CONF_KEY = "spark.topicloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
LOCAL_DIR_ENV_VAR = "TOPICLOOM_LOCAL_DIR"

_current_scope: ContextVar[list[SizedDataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as ``spark.checkpoint.dir`` names it.

    Only a local session may leave that unset. It then works in the folder that the environment
    variable TOPICLOOM_LOCAL_DIR names, or else in its warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    shared_dir = os.environ.get(LOCAL_DIR_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/topicloom/{name}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with its measured row count, size in bytes and any additional aggregates."""

    frame: DataFrame
    rows: int
    size: int
    totals: dict[str, Any]
    scratch: str | None = None

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_limit(self.frame.sparkSession)

    def narrowed(self, frame: DataFrame) -> SizedDataFrame:
        """Wrap a subset of this table's rows or columns, reusing its statistics as upper bounds."""
        return SizedDataFrame(frame, self.rows, self.size, {})

    def select(self, *columns: str | Column) -> SizedDataFrame:
        """Select columns, reusing this table's statistics as upper bounds."""
        return self.narrowed(self.frame.select(*columns))

    def discard(self) -> None:
        """Delete the scratch directory from ``snapshot``. A table at an explicit path is kept."""
        if self.scratch:
            files.remove(self.frame.sparkSession, self.scratch)


@dataclass(frozen=True)
class ScratchScope:
    """Tracks the scratch tables created in a scope and in its enclosing scope."""

    made: list[SizedDataFrame]
    outer: list[SizedDataFrame] | None

    def keep(self, table: SizedDataFrame) -> SizedDataFrame:
        """Exempt a table from this scope's cleanup, moving it to the enclosing scope, if any."""
        self.made[:] = [other for other in self.made if other is not table]
        if self.outer is not None:
            self.outer.append(table)
        return table


@contextmanager
def scratch_scope(keep: bool = False) -> Iterator[ScratchScope]:
    """Delete, on exit, the scratch directories created inside the block.

    Tables created in the block must not be read afterwards unless passed to ``ScratchScope.keep``.
    With ``keep=True``, tables created in the block are not tracked and outlive all enclosing
    scopes.
    """
    scope = ScratchScope([], _current_scope.get())
    token = _current_scope.set(None if keep else scope.made)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for table in scope.made:
            table.discard()


def _variable_length_bytes(field: StructField) -> Column | None:
    """Estimate a value's size beyond the fixed 8 bytes per field; None for fixed-width types."""
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(field.name)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(field.name) * 8
    return (
        None
        if isinstance(data_type, AtomicType)
        else F.octet_length(F.to_json(field.name))
    )


def _size_aggregates(frame: DataFrame, totals: dict[str, Column]) -> list[Column]:
    row_bytes = F.lit(8 * (len(frame.columns) + 1)).cast("long")
    for field_bytes in map(_variable_length_bytes, frame.schema):
        if field_bytes is not None:
            row_bytes += F.coalesce(field_bytes, F.lit(0))
    totals = {
        "rows": F.count("*"),
        "size": F.coalesce(F.sum(row_bytes), F.lit(0)),
        **totals,
    }
    return [aggregate.alias(name) for name, aggregate in totals.items()]


def measure_size(frame: DataFrame, **totals: Column) -> SizedDataFrame:
    """Measure a DataFrame that is cheap to recompute, such as a filtered table."""
    metrics = frame.agg(*_size_aggregates(frame, totals)).first().asDict()
    return SizedDataFrame(frame, metrics.pop("rows"), metrics.pop("size"), metrics)


def save(frame: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write a Parquet table and read it back. By default, fails if the path already exists."""
    frame.write.mode(mode).option(files.MARK_SUCCESS_CONF_KEY, "true").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def snapshot(
    frame: DataFrame, path: str | None = None, mode: str = "error", **totals: Column
) -> SizedDataFrame:
    """Materialize a DataFrame at ``path`` or in a scratch directory, and measure its size."""
    scratch_path = None if path else new_scratch_path(frame.sparkSession, "scratch")
    observation = Observation()
    saved = save(
        frame.observe(observation, *_size_aggregates(frame, totals)),
        path or scratch_path,
        mode,
    )
    metrics = dict(observation.get)
    result = SizedDataFrame(
        saved, metrics.pop("rows"), metrics.pop("size"), metrics, scratch_path
    )
    if (scope_tables := _current_scope.get()) is not None:
        scope_tables.append(result)
    return result


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
