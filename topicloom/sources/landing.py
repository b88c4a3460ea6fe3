"""Read and write the landing folder: JSON Lines files of posts, in subfolders at any depth."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.layout import join_lookup, filter_by_keys
from topicloom.sources import files
from topicloom.workspace import SizedDataFrame, scratch_scope, snapshot

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def _with_file_metadata(text: DataFrame) -> DataFrame:
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("landed_at"),
        # Spark would otherwise store invalid UTF-8 unchanged, which breaks other readers.
        F.make_valid_utf8("raw_line").alias("raw_line"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, landed_at, raw_line)`` for every line in the folder."""
    return _with_file_metadata(
        spark.read.schema("raw_line string").options(**_READ_OPTIONS).text(folder)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_lines``, reading each file once as it arrives."""
    reader = files.build_stream_reader(
        spark, "raw_line string", files_per_batch
    ).options(**_READ_OPTIONS)
    return _with_file_metadata(reader.text(folder))


def to_json_lines(posts: DataFrame) -> DataFrame:
    """Serialize posts to the JSON Lines format expected by the conversion step."""
    return posts.select(
        F.to_json(F.struct(F.col("post_id").alias("id"), "text")).alias("raw_line")
    )


def write_lines(lines: DataFrame, folder: str, lines_per_file: int = 0) -> None:
    """Write lines as text files in a new folder. A ``lines_per_file`` of 0 means no limit."""
    lines.select("raw_line").write.option("maxRecordsPerFile", lines_per_file).text(
        folder
    )


def deliver(
    lines: DataFrame, landing_dir: str, name: str, lines_per_file: int = 0
) -> None:
    """Write lines to a new subfolder of the landing folder, unless it already exists.

    The write is atomic and idempotent. Files are staged in a hidden folder that is then renamed, so
    a job watching the landing folder sees the complete delivery exactly once, even after retries.
    """
    spark = lines.sparkSession
    target = f"{landing_dir}/{name}"
    if not files.exists(spark, target):
        temp_dir = files.make_temp_path(target)
        write_lines(lines, temp_dir, lines_per_file)
        files.move(spark, temp_dir, target)


@scratch_scope()
def withdraw(ids: SizedDataFrame, landing_dir: str, deliveries: list[str]) -> None:
    """Delete the lines with the given ``post_id`` values from subfolders written by ``deliver``.

    Executors rewrite only the affected files, and each file is replaced by a rename. No lines are
    collected to the driver, and it is safe to retry after an interruption. Files are kept even if
    they end up empty.
    """
    spark = ids.frame.sparkSession
    folders = [f"{landing_dir}/{name}" for name in deliveries]
    if not (folders := [folder for folder in folders if files.exists(spark, folder)]):
        return
    lines = (
        spark.read.options(**_READ_OPTIONS)
        .text(folders)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.from_json("value", "id long")["id"].alias("post_id"),
            "value",
        )
    )
    affected_paths = (
        filter_by_keys(lines, ids.select("post_id")).select("path").distinct()
    )
    affected_files = snapshot(affected_paths.withColumn("file", F.sha2("path", 256)))
    retained_lines = join_lookup(
        join_lookup(lines, affected_files, ["path"]), ids, ["post_id"], "anti"
    )
    temp_dir = files.make_temp_path(folders[0])
    try:
        writer = (
            retained_lines.select("file", "value")
            .repartition("file")
            .write.partitionBy("file")
        )
        writer.option("maxRecordsPerFile", 0).text(temp_dir)
        for path, path_hash in affected_files.frame.toLocalIterator():
            files.replace(
                spark,
                _get_single_part_file(spark, f"{temp_dir}/file={path_hash}"),
                unquote(path),
            )
    finally:
        files.remove(spark, temp_dir)


def _get_single_part_file(spark: SparkSession, folder: str) -> str:
    """Return the path of a folder's part file, creating an empty file if Spark wrote none."""
    if names := files.list_names(spark, folder):
        return f"{folder}/{names[0]}"
    files.write_text(spark, f"{folder}/empty", "")
    return f"{folder}/empty"
