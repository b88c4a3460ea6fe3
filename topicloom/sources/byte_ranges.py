"""Read the byte ranges referenced by an index without scanning whole files."""

from __future__ import annotations

import bz2
import gzip
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import nullcontext
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.sources import files
from topicloom.sources.named_files import arrow_can_open, within

RANGE_COLUMNS = ["path", "byte_offset", "n_bytes"]
# A file's ranges are partitioned into splits of this size, so a large file can span several tasks.
STRETCH_BYTES = 16 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}

_SCHEMA = "path string, byte_offset long, n_bytes long, content binary"


def supports_range_reads(spark: SparkSession, folder: str) -> bool:
    """Return whether ``read_ranges`` can access the folder's file system."""
    return arrow_can_open(files.address(spark, folder))


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the ``content`` of each distinct ``(path, byte_offset, n_bytes)`` under a folder.

    ``content`` is null if the file is missing or doesn't contain the full range. Ranges with a null
    or negative value are dropped. Only the range metadata is shuffled, and each task opens a file
    once and seeks forward. Offsets in gzip and bzip2 files refer to uncompressed bytes, so a single
    task reads such a file up to the last requested byte.
    """
    spark = ranges.sparkSession
    if not supports_range_reads(spark, folder):
        raise ValueError(
            f"tasks can't seek in {folder}, as PyArrow doesn't reach that store"
        )
    uri = files.address(spark, folder)
    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        requested_ranges = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_bytes = [], 0
        for path, rows in groupby(requested_ranges, itemgetter("path")):
            for row in _read_file_ranges(rows, fs, within(root, path)):
                buffer.append(row)
                buffered_bytes += len(path) + len(row.get("content", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    is_compressed = F.regexp_extract("path", r"\.\w+\z", 0).isin(*DECOMPRESSORS)
    split_id = F.when(~is_compressed, F.expr(f"byte_offset div {STRETCH_BYTES}"))
    valid_ranges = (
        ranges.select(RANGE_COLUMNS)
        .dropna()
        .where("byte_offset >= 0 AND n_bytes >= 0")
        .distinct()
    )
    # Set the partition count explicitly: AQE would size tasks by the tiny metadata, not the content.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = valid_ranges.repartition(num_partitions, "path", split_id)
    return partitioned.sortWithinPartitions(RANGE_COLUMNS).mapInArrow(
        read_partition, schema
    )


def _read_file_ranges(
    rows: Iterable[dict], fs: FileSystem, path: str
) -> Iterator[dict]:
    if not fs.get_file_info(path).is_file:
        yield from rows
        return
    decompressor = DECOMPRESSORS.get(posixpath.splitext(path)[1])
    with fs.open_input_file(path) as raw, (decompressor or nullcontext)(raw) as stream:
        for row in rows:
            # Some file systems raise an error when seeking past the end of a file.
            if decompressor or row["byte_offset"] + row["n_bytes"] <= raw.size():
                stream.seek(row["byte_offset"])
                content = stream.read(row["n_bytes"])
                if stream.tell() == row["byte_offset"] + row["n_bytes"]:
                    row["content"] = content
            yield row
