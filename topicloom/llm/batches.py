"""Helpers for running Python over Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.functions.names import named

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which caps the row count in a chunk of tiny texts.
ROW_BYTES = 1 << 10


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.

    Long texts fill Spark's default of 64 MB, and each task holds several off-heap copies of a
    batch, which count against the executor's memory overhead. Jobs call this; operators don't
    modify their caller's session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def encode_utf8(text: Column | str) -> Column:
    """Encode a text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Split rows into consecutive slices of at most ``CHUNK_BYTES`` plus one additional text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def map_texts(
    df: DataFrame,
    text_col: str,
    schema: str,
    make_mapper: Callable[[], Callable[[list[bytes]], Sequence[Sequence]]],
) -> DataFrame:
    """Replace ``text_col`` with the columns of ``schema``, producing one row per input row.

    Each task calls ``make_mapper`` once. The returned function maps a list of UTF-8 texts (nulls
    become empty) to the values of each new column. Existing columns with those names are replaced.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(text_col, *added_schema.names).schema
    arrow_types = to_arrow_schema(added_schema).types
    output_names = [*passthrough_schema.names, *added_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = make_mapper()
        for batch in batches:
            for chunk in pieces(batch.columns[-1]):
                *passthrough_arrays, texts = batch[chunk].columns
                added_arrays = map(pa.array, mapper(texts.to_pylist()), arrow_types)
                yield pa.record_batch(
                    [*passthrough_arrays, *added_arrays], output_names
                )

    # Alias the inputs by position, since ``mapInArrow`` fails on column names containing a dot.
    input_cols = [*map(named, passthrough_schema.names), encode_utf8(text_col)]
    input_df = df.select(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    return input_df.mapInArrow(
        map_batches, StructType([*passthrough_schema, *added_schema])
    )
