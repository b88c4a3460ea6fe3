"""Run a streaming query with a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from topicloom.workspace import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available input and stops. If ``every`` is set, for example
    to ``"30 seconds"``, it keeps running at that interval. ``files_per_batch`` limits each
    micro-batch, not the total input.
    """

    every: str | None = None
    files_per_batch: int | None = None


def run(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    config: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint in ``out_dir``.

    After a failure, Spark replays the unfinished batch with the same rows and batch id. To be
    idempotent, ``process_batch`` must commit under that id and read only earlier versions of its
    own tables.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_with_cleanup).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
