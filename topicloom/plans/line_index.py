"""Jobs that index the lines of a landing directory by byte offset and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.operators.layout import join_skewed, with_group_size
from topicloom.operators.posts import parse_posts
from topicloom.sources.byte_ranges import (
    RANGE_COLUMNS,
    supports_range_reads,
    read_ranges,
)
from topicloom.sources.line_offsets import SPLIT_BYTES, read_placed_lines
from topicloom.workspace import run_concurrently, save, scratch_scope, snapshot

# Lines are numbered within chunks of this size, so no file has to fit in a single task.
STRETCH_BYTES = 16 * 1024 * 1024
LOCATION_COLUMNS = ["file_name", "byte_offset", "n_bytes"]


@scratch_scope()
def index_folder(
    spark: SparkSession, landing_dir: str, out_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Write the ``index`` and ``quarantine`` tables for a directory of JSON Lines files.

    The index has a row per line with ``file_name``, ``byte_offset``, 1-based ``line_no`` and
    ``n_bytes``, plus ``reason`` for an invalid line or ``post_id`` for a valid one. ``n_bytes``
    excludes the line terminator (LF or CRLF). In a file's last line only, an invalid UTF-8
    sequence counts as the three bytes of U+FFFD. The quarantine holds the invalid lines with their
    location and rejection reason. Each file is read once.
    """
    index, quarantine = index_lines(read_placed_lines(spark, landing_dir, split_bytes))
    saved_index, _ = run_concurrently(
        spark,
        lambda: save(index, f"{out_dir}/index"),
        lambda: save(quarantine, f"{out_dir}/quarantine"),
    )
    return saved_index


def index_lines(lines_with_offsets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the index and quarantine for ``index_folder``. The input must cover whole files."""
    lines = lines_with_offsets.withColumns(
        {
            "end_bytes": F.when(F.col("raw_line").endswith("\r"), 2).otherwise(1),
            "raw_line": F.regexp_replace("raw_line", r"\r\z", ""),
        }
    )
    parsed = parse_posts(lines).withColumns(
        {
            "text_bytes": F.octet_length("raw_line"),
            "raw_line": F.when(F.col("reason").isNotNull(), F.col("raw_line")),
        }
    )
    parsed = snapshot(parsed.drop("text")).frame
    quarantine = parsed.dropna(subset="reason").select(
        "file_name", "byte_offset", "reason", "raw_line"
    )
    return _add_line_numbers(parsed.drop("raw_line")), quarantine


def read_indexed_lines(index: DataFrame, landing_dir: str) -> DataFrame:
    """Add ``raw_line`` to each index row, or null if the line no longer exists.

    Only the indexed byte ranges are read. Storage accessible only through Hadoop falls back to a
    full directory scan. Assumes that files are either unchanged since indexing or deleted.
    """
    if supports_range_reads(index.sparkSession, landing_dir):
        ranges = read_ranges(
            index.select(LOCATION_COLUMNS).toDF(*RANGE_COLUMNS), landing_dir
        )
        lines = ranges.toDF(*LOCATION_COLUMNS, "raw_line")
        join_keys = LOCATION_COLUMNS
        line = F.make_valid_utf8(F.col("raw_line").cast("string"))
        # The byte range of a file's first line includes any byte order mark, so strip it.
        without_bom = F.regexp_replace(line, "^\ufeff", "")
        line = F.when(F.col("byte_offset") == 0, without_bom).otherwise(line)
    else:
        lines = read_placed_lines(index.sparkSession, landing_dir)
        join_keys = LOCATION_COLUMNS[:2]
        line = F.regexp_replace("raw_line", r"\r\z", "")
    return index.drop("raw_line").join(
        lines.withColumn("raw_line", line), join_keys, "left"
    )


def find_duplicate_deliveries(index: DataFrame, landing_dir: str) -> DataFrame:
    """Return the raw lines of all posts that were delivered more than once.

    Each row has its location and ``raw_line``, plus the post's ``n_deliveries`` and ``n_texts``,
    the number of distinct texts among the lines that are still readable. One text indicates a
    replayed feed; more indicate an edited post or a reused id. Posts delivered once aren't read.
    """
    with_counts = with_group_size(
        index.dropna(subset="post_id"), "post_id", "n_deliveries"
    )
    lines = read_indexed_lines(with_counts.filter("n_deliveries > 1"), landing_dir)
    lines = lines.select(
        "post_id", *LOCATION_COLUMNS[:2], "line_no", "raw_line", "n_deliveries"
    )
    lines = snapshot(lines).frame
    posts = parse_posts(lines.select("raw_line").dropna())
    text_counts = posts.groupBy("post_id").agg(
        F.count_distinct("text").alias("n_texts")
    )
    return join_skewed(lines, text_counts, "post_id", "left").fillna({"n_texts": 0})


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    chunk_keys = ["file_name", "stretch"]
    lines = lines.withColumn("stretch", F.expr(f"byte_offset div {STRETCH_BYTES}"))
    counts = lines.groupBy(chunk_keys).agg(
        F.count("*").alias("n"), F.min("byte_offset").alias("low")
    )
    file_window = Window.partitionBy("file_name").orderBy("stretch")
    chunk_offsets = counts.select(
        *chunk_keys,
        (F.sum("n").over(file_window) - F.col("n")).alias("lines_before"),
        F.lead("low").over(file_window).alias("offset_after"),
    )
    chunk_window = Window.partitionBy(chunk_keys).orderBy("byte_offset")
    next_offset = F.coalesce(F.lead("byte_offset").over(chunk_window), "offset_after")
    # Offsets give the right length even for invalid UTF-8. Only a file's last line uses text_bytes.
    n_bytes = F.coalesce(
        next_offset - F.col("byte_offset") - F.col("end_bytes"), "text_bytes"
    )
    return lines.join(chunk_offsets, chunk_keys).select(
        "file_name",
        "byte_offset",
        (F.col("lines_before") + F.row_number().over(chunk_window)).alias("line_no"),
        n_bytes.alias("n_bytes"),
        "reason",
        "post_id",
    )
