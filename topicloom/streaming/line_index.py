"""Index landed files incrementally, so that any post can be traced back to its source lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.plans.line_index import index_lines
from topicloom.sources.line_offsets import SPLIT_BYTES, lines_of, stream_file_metadata
from topicloom.sources.lookup import LookupTable
from topicloom.sources.versioned import AppendTable
from topicloom.streaming.runner import Pace, run
from topicloom.workspace import run_concurrently, snapshot

INDEX_SCHEMA = "file_name string, byte_offset long, line_no long, n_bytes long, reason string, post_id long"
QUARANTINE_SCHEMA = "file_name string, byte_offset long, reason string, raw_line string"


class NoLineIndex(LookupError):
    """Raised when no stream has written a line index to the given directory."""


def watch_and_index(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    pace: Pace = Pace(),
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Index the lines of each new file in ``places``, and append invalid ones to ``bad_lines``.

    Returns all line locations so far. The two tables match the index and quarantine that
    ``index_folder`` would write, but a batch reads only its own files and none of the history.
    """
    locations = _open_locations_table(spark, out_dir)
    quarantine = AppendTable(spark, f"{out_dir}/bad_lines", QUARANTINE_SCHEMA)

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        index, invalid_lines = index_lines(
            lines_of(new_files, landing_dir, split_bytes)
        )
        run_concurrently(
            new_files.sparkSession,
            lambda: locations.commit(index, batch_id),
            lambda: quarantine.commit(invalid_lines, batch_id),
        )

    run(
        stream_file_metadata(spark, landing_dir, pace.files_per_batch),
        process_batch,
        out_dir,
        pace,
    )
    return locations.read()


def look_up_post_locations(post_ids: DataFrame, out_dir: str) -> DataFrame:
    """Return the location of every delivery of each ``post_id``, as indexed by ``watch_and_index``.

    The amount of data read scales with the number of ids, not with the size of the index.
    """
    locations = _open_locations_table(post_ids.sparkSession, out_dir)
    if locations.newest_version() is None:
        raise NoLineIndex(f"{out_dir} holds no index of landed lines")
    return locations.rows_for(snapshot(post_ids.select("post_id")))


def _open_locations_table(spark: SparkSession, out_dir: str) -> LookupTable:
    return LookupTable(spark, f"{out_dir}/places", INDEX_SCHEMA, "post_id")
