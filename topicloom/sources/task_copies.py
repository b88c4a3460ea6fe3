"""Give each Python task a local copy of a folder that is only accessible through Hadoop."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.names import unique_column_name
from topicloom.operators.ranking import ROWS_PER_PARTITION

Batches = Iterator[pa.RecordBatch]


def map_with_local_copy(
    df: DataFrame,
    folder: str,
    func: Callable[[str, Batches], Batches],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow``, also passing ``func`` the URI of a local copy of a flat ``folder``.

    A Cartesian join pairs the first row of each partition with every file, then pairs all of the
    partition's rows with a null sentinel row. Each task therefore reads the files itself, one at a
    time, with no shuffle and no data passing through the driver. The copy is deleted when the task
    ends.
    """
    spark, input_columns = df.sparkSession, df.columns
    name_col, content_col, is_first_col = (
        unique_column_name(name, df) for name in ("_name", "_content", "_first")
    )
    binary_files = spark.read.format("binaryFile").load(folder)
    n_files = len(binary_files.inputFiles())
    file_contents = binary_files.select("_metadata.file_name", "content").toDF(
        name_col, content_col
    )
    sentinel = spark.range(1, numPartitions=1).select(F.lit(None), F.lit(None))
    flagged = df.withColumn(
        is_first_col, F.monotonically_increasing_id() % ROWS_PER_PARTITION == 0
    )
    files_with_sentinel = (
        file_contents.union(sentinel).coalesce(1).hint("shuffle_replicate_nl")
    )
    joined = files_with_sentinel.join(
        flagged, F.col(is_first_col) | F.col(name_col).isNull()
    )

    def copy_and_map(batches: Batches) -> Batches:
        with TemporaryDirectory() as local_dir:
            buffered_batches, n_missing = [], n_files
            for batch in batches:
                for file_name, content in zip(
                    *batch.select([name_col, content_col]).drop_null().columns
                ):
                    Path(local_dir, file_name.as_py()).write_bytes(content.as_buffer())
                    n_missing -= 1
                buffered_batches.append(extract_input_rows(batch))
                if not n_missing:
                    break
            if buffered_batches and n_missing:
                raise FileNotFoundError(
                    f"{n_missing} of the files in {folder} didn't reach the task"
                )
            remaining_batches = map(extract_input_rows, batches)
            yield from func(
                Path(local_dir).as_uri(),
                filter(len, chain(buffered_batches, remaining_batches)),
            )

    def extract_input_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(input_columns).filter(batch[name_col].is_null())

    return joined.drop(is_first_col).mapInArrow(copy_and_map, schema)
