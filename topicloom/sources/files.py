"""Helpers for markers, manifests, renames and streams on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

SUCCESS_MARKER = "_SUCCESS"
# Writer option that enables the success marker, which some clusters disable by default.
MARK_SUCCESS_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that processes every file once, regardless of its age.

    By default Spark skips files more than a week older than the newest, which would drop backfills.
    The trade-off is that the stream tracks the names of processed files indefinitely.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def address(spark: SparkSession, path: str) -> str:
    """Return the path as a URI, for code that doesn't use Hadoop."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_folders(spark: SparkSession, folder: str) -> int:
    """Count a folder's subfolders recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getDirectoryCount() - 1


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    temp_path = make_temp_path(path)
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def replace(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically replace the file at ``path`` with the fully written file at ``draft``."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    hadoop_path = hadoop_fs.Path(qualify_path(spark, path))
    context = hadoop_fs.FileContext.getFileContext(
        hadoop_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    context.rename(hadoop_fs.Path(draft), hadoop_path, options)


def make_temp_path(path: str) -> str:
    """Return a unique hidden path in the same folder, which readers of that folder ignore."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_draft-{uuid.uuid4().hex}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, own: str) -> None:
    """Recursively delete a file or folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, own)
    fs.delete(hadoop_path, True)
