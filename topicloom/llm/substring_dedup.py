"""Deduplicate long passages across documents using content-defined chunking.

Texts are split into chunks, and a chunk is a duplicate if its digest occurs in a document with a
smaller id. A passage starts and ends inside chunks that differ, so each run of duplicates is then
extended: its boundary chunk is rehashed with one more word, then two and so on, as is the same
chunk in the other documents that contain it. The run takes the longest extension that is also a
duplicate of any earlier document. Only digests and offsets are grouped, never texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import add, sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from topicloom.functions.names import unique_column_name
from topicloom.llm.batches import map_texts, pieces, encode_utf8
from topicloom.llm.firsts import find_duplicates_with_min_id
from topicloom.llm.gear_chunks import HASH_BYTES, find_chunk_boundaries
from topicloom.operators.layout import filter_by_keys
from topicloom.workspace import measure_size, scratch_scope, snapshot

# Longer runs without whitespace are split between characters, to support scripts without spaces.
MAX_WORD_BYTES = 40
_SPACE = re.compile(rb"\s")
_WORD_STEP = re.compile(rb"\s*\S+|\s+")
_BYTE_STEP = re.compile(rb"(?s).")
_TEXT_KEYS = ["id", "version"]
_EXTENSIONS_SCHEMA = (
    "id long, version long, number int, forward boolean, ends_run boolean, "
    "digests array<long>, offsets array<int>"
)


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Thresholds for removing a duplicate: at least ``min_words`` words or ``min_bytes`` bytes.

    Chunks average ``2 * radius + 1`` bytes, and a passage is detected if it contains a full chunk.
    """

    min_words: int = 50
    min_bytes: int = 1000
    radius: int = 24


def remove_repeated_passages(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    removed: str = "removed",
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds or replaces the ``removed`` column, which lists each removed span's ``start`` and ``stop``
    as byte offsets into the original text. Spans cover whole words, and the remaining segments are
    joined with newlines. Texts with nothing to remove, including null and empty ones, are unchanged.
    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are excluded from matching. Every row is returned with its other columns, and each text is read
    in full regardless of length. Empty input produces empty output.

    Chunks are matched independently, so a passage is also removed if overlapping parts of it occur
    in several earlier documents and none contains all of it.
    """
    keys = [
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
    ]
    with scratch_scope() as scope:
        texts = docs.select(*keys, "text").dropna()
        with scratch_scope() as chunk_scope:
            seeds = chunk_scope.keep(
                snapshot(_select_seed_chunks(_shared_chunks(texts, settings)))
            )
        runs = _extend_duplicate_runs(_compute_extensions(seeds.frame, texts, settings))
        runs = scope.keep(snapshot(runs)).frame.alias("runs")

    join_condition = [
        runs["id"] == F.col("doc.doc_id"),
        runs["version"] == F.xxhash64("doc.text"),
    ]
    matched_text = F.when(F.isnotnull("runs.ends"), encode_utf8("doc.text"))
    result_col = unique_column_name(f"{removed}_cut", docs)
    joined = docs.alias("doc").join(runs, join_condition, "left")
    joined = joined.select(
        "doc.*", _cut(matched_text, F.col("runs.ends"), settings).alias(result_col)
    )
    updates = {
        "text": F.coalesce(F.col(result_col)["text"], "text"),
        removed: F.col(result_col)["removed"],
    }
    return joined.withColumns(updates).drop(result_col)


def _shared_chunks(texts: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    """Return ``number``, ``digest`` and a ``repeat`` flag for chunks found in several documents."""

    def hash_chunks(content: bytes) -> np.ndarray:
        spans = pairwise(find_chunk_boundaries(content, settings.radius).tolist())
        return _to_int64(
            xxh3_64_intdigest(content[start:stop]) for start, stop in spans
        )

    def hash_batch(contents: list[bytes]) -> list[list]:
        return [list(map(hash_chunks, contents))]

    hashed = snapshot(
        map_texts(texts, "text", "digests array<long>", lambda: hash_batch)
    )
    chunks = hashed.frame.select(
        *_TEXT_KEYS, F.posexplode("digests").alias("number", "digest")
    )
    is_duplicate = (F.col("id") > F.col("first")).alias("repeat")
    return (
        find_duplicates_with_min_id(chunks, "digest")
        .select(*chunks.columns, is_duplicate)
        .distinct()
    )


def _to_int64(digests: Iterator[int]) -> np.ndarray:
    return np.fromiter(digests, np.uint64).view(np.int64)


def _select_seed_chunks(chunks: DataFrame) -> DataFrame:
    """Collect, per text, the boundary chunks of duplicate runs and first occurrences of such chunks.

    These are sufficient because a text that diverges after a known chunk ends a run at that chunk.
    """
    text_window = Window.partitionBy(*_TEXT_KEYS, "repeat").orderBy("number")

    def is_run_boundary(step: int) -> Column:
        is_contiguous = (
            F.lead("number", step).over(text_window).eqNullSafe(F.col("number") + step)
        )
        return F.col("repeat") & ~is_contiguous

    flagged = chunks.withColumns(
        {"opens": is_run_boundary(-1), "closes": is_run_boundary(1)}
    )
    flagged = snapshot(flagged.where("opens OR closes OR NOT repeat")).frame
    run_ends = flagged.where("opens").withColumn("forward", F.lit(False))
    run_ends = run_ends.union(
        flagged.where("closes").withColumn("forward", F.lit(True))
    )
    originals = flagged.where("NOT repeat").join(
        run_ends.select("digest", "forward").distinct(), "digest"
    )
    seeds = F.collect_list(
        F.struct("number", "forward", F.col("repeat").alias("ends_run"))
    )
    by_text = (
        run_ends.unionByName(originals).groupBy(*_TEXT_KEYS).agg(seeds.alias("places"))
    )
    return by_text.select(
        *_TEXT_KEYS, "places.number", "places.forward", "places.ends_run"
    )


def _compute_extensions(
    seeds: DataFrame, texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the ``digests`` and end ``offsets`` of each seed chunk's successive extensions."""
    schema = StructType.fromDDL(_EXTENSIONS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def extend_rows(rows: list[dict]) -> Iterator[tuple]:
        for row in rows:
            bounds = find_chunk_boundaries(row["text"], settings.radius).tolist()
            for chunk_index, forward, ends_run in zip(
                row["number"], row["forward"], row["ends_run"]
            ):
                extensions = _extend_chunk(
                    row["text"], bounds, chunk_index, forward, settings.radius
                )
                yield row["id"], row[
                    "version"
                ], chunk_index, forward, ends_run, *extensions

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice] for batch in batches for row_slice in pieces(batch["text"])
        ):
            columns = zip(*extend_rows(rows.to_pylist()))
            yield pa.record_batch(
                list(map(pa.array, columns, arrow_schema.types)), arrow_schema
            )

    seed_texts = filter_by_keys(texts, measure_size(seeds.select("id")))
    joined = seed_texts.join(seeds, _TEXT_KEYS).withColumn("text", encode_utf8("text"))
    return snapshot(joined.mapInArrow(extend_batches, schema)).frame


def _extend_chunk(
    content: bytes, bounds: list[int], chunk_index: int, forward: bool, radius: int
) -> tuple[np.ndarray, list[int]]:
    """Extend a chunk word by word, or byte by byte if it contains no whitespace.

    The extension only needs to cover the adjacent chunk and the bytes that determine its far
    boundary, since a text that matched all of those would contain that chunk too.
    """
    start, stop = bounds[chunk_index : chunk_index + 2]
    if forward:
        limit = bounds[min(chunk_index + 2, len(bounds) - 1)] + radius + 1
        context = content[stop:limit] + b" " * (limit > len(content))
    else:
        limit = bounds[max(chunk_index - 1, 0)] - radius - HASH_BYTES - 1
        context = content[max(limit, 0) : start][::-1] + b" " * (limit < 0)
    # Drop the last token: it is either a word the limit may have truncated or the padding space.
    tokens = (
        _WORD_STEP if _SPACE.search(content, start, stop) else _BYTE_STEP
    ).findall(context)[:-1]
    chunk_digest = xxh3_64_intdigest(content[start:stop], forward)
    digests = accumulate(
        tokens, lambda acc, token: xxh3_64_intdigest(token, acc), initial=chunk_digest
    )
    advance, boundary = (add, stop) if forward else (sub, start)
    return _to_int64(digests), list(
        accumulate(map(len, tokens), advance, initial=boundary)
    )


def _extend_duplicate_runs(extensions: DataFrame) -> DataFrame:
    """Return ``ends`` for each text with duplicates: alternating start and stop offsets of runs."""
    entries = F.inline(F.arrays_zip("digests", "offsets")).alias("digest", "offset")
    exploded = extensions.select(*_TEXT_KEYS, "number", "forward", "ends_run", entries)
    duplicates = find_duplicates_with_min_id(exploded, "digest").where(
        "ends_run AND id > first"
    )
    farthest_offset = F.when(F.col("forward"), F.max("offset")).otherwise(
        F.min("offset")
    )
    run_ends = duplicates.groupBy(*_TEXT_KEYS, "number", "forward").agg(
        farthest_offset.alias("offset")
    )
    sorted_ends = F.sort_array(F.collect_list(F.struct("number", "forward", "offset")))
    return run_ends.groupBy(*_TEXT_KEYS).agg(sorted_ends["offset"].alias("ends"))


def _cut(text: Column, ends: Column, settings: SubstringDedupSettings) -> Column:
    """Return a struct of the deduplicated ``text`` (null if unchanged) and the ``removed`` spans."""
    span_type = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    result_type = pa.struct([("text", pa.string()), ("removed", pa.list_(span_type))])

    def remove_spans(
        content: bytes, run_ends: list[int]
    ) -> tuple[str | None, list[tuple[int, int]]]:
        spans = _filter_long_passages(content, run_ends, settings)
        bounds = [0, *(offset for span in spans for offset in span), len(content)]
        segments = (
            content[start:stop].strip()
            for start, stop in zip(bounds[::2], bounds[1::2])
        )
        return (
            b"\n".join(filter(None, segments)).decode(errors="replace")
            if spans
            else None
        ), spans

    @F.arrow_udf("text string, removed array<struct<start int, stop int>>")
    def remove_spans_udf(contents: pa.Array, batch_run_ends: pa.Array) -> pa.Array:
        results = (
            (
                remove_spans(content.as_py(), run_ends.as_py())
                if run_ends.is_valid
                else (None, [])
            )
            for content, run_ends in zip(contents, batch_run_ends)
        )
        return pa.array(results, result_type, size=len(contents))

    # Mark as nondeterministic so a downstream filter doesn't make Spark evaluate the UDF twice.
    return remove_spans_udf.asNondeterministic()(text, ends)


def _filter_long_passages(
    content: bytes, ends: list[int], settings: SubstringDedupSettings
) -> list[tuple[int, int]]:
    """Return the runs long enough to remove. Adjacent runs must each meet the threshold."""
    passages: list[tuple[int, int]] = []
    for start, stop in sorted(zip(ends[::2], ends[1::2])):
        start = _snap_to_boundary(content, start, 1)
        stop = _snap_to_boundary(content, stop, -1)
        passage = content[start:stop]
        if (
            len(passage) < settings.min_bytes
            and len(passage.split()) < settings.min_words
        ):
            continue
        if passages and start <= passages[-1][1]:
            start, previous_stop = passages.pop()
            stop = max(stop, previous_stop)
        passages.append((start, stop))
    return passages


def _snap_to_boundary(content: bytes, position: int, direction: int) -> int:
    """Return the nearest word boundary in ``direction``, falling back to a character boundary."""
    candidates = range(
        position,
        min(max(position + direction * MAX_WORD_BYTES, -1), len(content) + 1),
        direction,
    )
    for offset in candidates:
        if offset in (0, len(content)) or _SPACE.search(
            content, offset - 1, offset + 1
        ):
            return offset
    return next(
        (offset for offset in candidates if content[offset] & 0xC0 != 0x80), position
    )
