"""Read text files with the byte offset of each line, which Spark's text source doesn't expose."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources import files
from topicloom.sources.sequence_files import pair_rdd_to_dataframe

SPLIT_BYTES = 128 * 1024 * 1024
OFFSET_LINES_SCHEMA = "file_name string, byte_offset long, raw_line string"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_placed_lines(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return ``(file_name, byte_offset, raw_line)`` for every line under a folder, recursively.

    File names are relative to the folder. Only a line feed ends a line, and invalid UTF-8 is
    replaced with U+FFFD. The offsets are the keys from Hadoop's line reader, and rows stay in the
    JVM. Large files are read in splits of ``split_bytes``, and small files are coalesced into shared
    tasks. Offsets in gzip files refer to uncompressed bytes. bzip2 files are rejected because their
    splits don't provide uncompressed offsets.
    """
    paths = [files.qualify_path(spark, folder)]
    total_bytes = files.get_size_bytes(spark, folder)
    return _read_lines_with_offsets(spark, folder, paths, total_bytes, split_bytes)


def stream_file_metadata(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` and ``length`` of each new file without opening it."""
    reader = files.build_stream_reader(spark, _FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    return reader.load(folder, recursiveFileLookup=True).select("path", "length")


def lines_of(
    arrivals: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the ``read_placed_lines`` rows for one micro-batch of ``stream_file_metadata``.

    Only file metadata is collected, and the stream already tracks these files on the driver.
    """
    spark = arrivals.sparkSession
    file_sizes = dict(arrivals.collect())
    if not file_sizes:
        return spark.createDataFrame([], OFFSET_LINES_SCHEMA)
    return _read_lines_with_offsets(
        spark, folder, sorted(file_sizes), sum(file_sizes.values()), split_bytes
    )


def _read_lines_with_offsets(
    spark: SparkSession,
    folder: str,
    paths: list[str],
    total_bytes: int,
    split_bytes: int,
) -> DataFrame:
    hadoop = spark._jvm.org.apache.hadoop
    root = files.qualify_path(spark, folder)
    job = hadoop.mapreduce.Job.getInstance(spark._jsc.hadoopConfiguration())
    job.getConfiguration().set("textinputformat.record.delimiter", "\n")
    input_formats = hadoop.mapreduce.lib.input
    hadoop_paths = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(paths))
    for i, path in enumerate(paths):
        # Escape special characters because Hadoop treats each path as a glob pattern.
        hadoop_paths[i] = hadoop.fs.Path(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))
    input_formats.FileInputFormat.setInputPaths(job, hadoop_paths)
    input_formats.FileInputFormat.setInputDirRecursive(job, True)
    input_formats.FileInputFormat.setMaxInputSplitSize(job, split_bytes)
    classes = (input_formats.TextInputFormat, hadoop.io.LongWritable, hadoop.io.Text)
    records = spark._jsc.newAPIHadoopRDD(
        job.getConfiguration(), *(cls._java_lang_class for cls in classes)
    )

    file_name = F.substr(F.input_file_name(), F.lit(len(root.rstrip("/")) + 2))
    bzip2_error = F.raise_error(
        F.concat(F.lit("unpack this file to get its offsets: "), file_name)
    )
    lines = pair_rdd_to_dataframe(
        spark, records, "byte_offset long, raw_line string"
    ).select(
        F.when(file_name.endswith(".bz2"), bzip2_error)
        .otherwise(file_name)
        .alias("file_name"),
        "*",
    )
    num_partitions = math.ceil(total_bytes / split_bytes)
    return lines.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))
