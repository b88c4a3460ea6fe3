"""Write files with exact names and contents taken from rows, which Spark's writers don't support."""

from __future__ import annotations

import bz2
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import nullcontext
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.sources import files

# Subfolder that holds files until they are fully written.
_STAGING_DIR = "_staging"


def write_files(df: DataFrame, folder: str, compress: bool = False) -> None:
    """Write each row's ``line`` to the file at its relative ``path`` in a new folder.

    Each line is terminated by a line feed. The rows for a file must be ordered and contiguous within
    a single partition. The folder is created atomically.
    """
    spark = df.sparkSession
    temp_dir = files.make_temp_path(folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    df = df.select("path", "line")
    uri = files.address(spark, temp_dir)
    if arrow_can_open(uri):
        _write_in_tasks(df, uri, compress)
    else:
        _write_and_rename(df, temp_dir, compress)
    files.remove(spark, f"{temp_dir}/{_STAGING_DIR}")
    files.write_success_marker(spark, temp_dir)
    files.move(spark, temp_dir, folder)


def within(folder: str, path: str) -> str:
    """Join a relative path to a folder, rejecting paths that could allow path traversal."""
    if any(segment in ("", ".", "..") for segment in path.split("/")):
        raise ValueError(f"{path!r} isn't a path within the folder")
    return f"{folder}/{path}"


def _write_in_tasks(df: DataFrame, uri: str, compress: bool) -> None:
    """Write from executors, staging and then renaming each file so task failures and retries are safe."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, lines in groupby(rows, itemgetter(0)):
            staging_path = f"{folder}/{_STAGING_DIR}/{uuid.uuid4().hex}"
            target_path = within(folder, path)
            for file_path in (staging_path, target_path):
                fs.create_dir(posixpath.dirname(file_path))
            with (
                fs.open_output_stream(staging_path, buffer_size=1 << 20) as raw,
                bz2.open(raw, "wb") if compress else nullcontext(raw) as stream,
            ):
                for _, line in lines:
                    stream.write(f"{line}\n".encode())
            fs.move(staging_path, target_path)
            yield pa.record_batch({"path": [path]})

    df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def arrow_can_open(uri: str) -> bool:
    """Return whether Python tasks can access a URI through PyArrow, without Hadoop."""
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _write_and_rename(df: DataFrame, folder: str, compress: bool) -> None:
    """Write with Spark and rename each file on the driver, for file systems only Hadoop supports."""
    spark = df.sparkSession
    staging_dir = f"{folder}/{_STAGING_DIR}"
    numbered = df.select(
        F.hex("path").alias("path"),
        F.monotonically_increasing_id().alias("place"),
        "line",
    )
    writer = (
        numbered.sortWithinPartitions("path", "place")
        .drop("place")
        .write.partitionBy("path")
    )
    writer.option("maxRecordsPerFile", 0).text(
        staging_dir, "bzip2" if compress else "none"
    )
    for partition_dir in files.list_names(spark, staging_dir):
        [part_file] = files.list_names(spark, f"{staging_dir}/{partition_dir}")
        path = bytes.fromhex(partition_dir.removeprefix("path=")).decode()
        files.move(
            spark, f"{staging_dir}/{partition_dir}/{part_file}", within(folder, path)
        )
