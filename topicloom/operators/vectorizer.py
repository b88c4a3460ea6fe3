"""TF-IDF vectorization of texts against a dictionary of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators.layout import (
    KeyCounts,
    count_keys,
    join_lookup,
    sample_for_skew,
)
from topicloom.operators.sparse_rows import SparseRows, run_starts
from topicloom.operators.vectors import (
    VECTOR_COLUMNS,
    Step,
    extended_schema,
    to_unit_length,
)
from topicloom.workspace import SizedDataFrame, snapshot


class Vectorizer:
    """Computes TF-IDF weights from a ``lookup`` of ``(term, term_id, idf)`` with unique terms.

    A term id's weight in a text is ``sqrt(occurrences) * idf``. In every method, ``keys`` uniquely
    identify a row of ``texts`` and ``tokens`` is an array of strings. If the lookup is too large to
    broadcast, ``uses`` supplies token counts for detecting skewed join keys. If it is omitted, the
    counts are estimated from a sample of the texts.
    """

    def __init__(self, lookup: SizedDataFrame, uses: KeyCounts | None = None):
        self.lookup = lookup
        self.uses = uses

    def weigh(self, texts: DataFrame, keys: list[str], tokens: Column) -> DataFrame:
        """Return ``(keys, term_id, occurrences, weight)`` with unnormalized weights.

        A text that doesn't start with a known token also gets a row with a null ``term_id``, so
        every text appears in the output.
        """
        tokenized = self._tokenize(texts, keys, tokens)
        if self.lookup.fits_broadcast:
            return _map_weights(tokenized, keys, self.shipped)
        return self._weigh(tokenized, keys)

    def _tokenize(self, texts: DataFrame, kept: list[str], tokens: Column) -> DataFrame:
        """Tokenize the texts, materializing the result if it will be read more than once."""
        tokenized = texts.select(*kept, tokens.alias("tokens"))
        return (
            tokenized
            if self.lookup.fits_broadcast or self.uses
            else snapshot(tokenized).frame
        )

    def _weigh(self, tokenized: DataFrame, keys: list[str]) -> DataFrame:
        exploded = F.posexplode_outer("tokens").alias("at", "term")
        key_counts = self.uses or count_keys(
            sample_for_skew(tokenized).select(exploded), ["term"]
        )
        term_counts = (
            join_lookup(
                tokenized.select(*keys, exploded),
                self.lookup,
                ["term"],
                "left",
                key_counts,
            )
            .filter(F.col("term_id").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
            .select(*keys, "term_id", "idf")
            .repartition(*keys)
            .groupBy(*keys, "term_id")
            .agg(F.count("*").alias("occurrences"), F.max("idf").alias("idf"))
        )
        return term_counts.withColumn(
            "weight", F.sqrt("occurrences") * F.col("idf")
        ).drop("idf")

    def vectorize(
        self,
        texts: DataFrame,
        keys: list[str],
        tokens: Column,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``keys``, ``passthrough_cols`` and the L2-normalized vector of every text.

        With a broadcastable lookup this is a map-only operation, about twice as fast as the
        explode, join and aggregate used for larger lookups.
        """
        output_cols = [*keys, *passthrough_cols]
        tokenized = self._tokenize(texts, output_cols, tokens)
        if step := self.step(output_cols):
            schema = extended_schema(
                tokenized, output_cols, "term_ids array<long>, weights array<double>"
            )
            return tokenized.mapInArrow(step, schema)
        entry = F.when(F.col("term_id").isNotNull(), F.struct("term_id", "weight"))
        by_text = self._weigh(tokenized, keys).groupBy(*keys)
        vectors = by_text.agg(
            F.sort_array(F.collect_list(entry)).alias("entries")
        ).select(
            *keys,
            F.col("entries.term_id").alias("term_ids"),
            to_unit_length(F.col("entries.weight")).alias("weights"),
        )
        return (
            tokenized.select(*output_cols).join(vectors, keys)
            if passthrough_cols
            else vectors
        )

    def step(self, kept: list[str]) -> Step | None:
        """Return a ``mapInArrow`` function, or None if the lookup is too large to broadcast.

        The function maps batches with a ``tokens`` column to the ``kept`` and vector columns.
        """
        return self.shipped and _make_vectorize_step(kept, self.shipped)

    @cached_property
    def shipped(self) -> Broadcast | None:
        """The lookup as a broadcast variable, or None if it is too large.

        Holds the sorted terms, each term's index into the ids, the distinct ids, and their IDFs.
        """
        if not self.lookup.fits_broadcast:
            return None
        table = self.lookup.frame.toArrow().sort_by("term")
        term_ids, first_idx, id_indices = np.unique(
            table["term_id"], return_index=True, return_inverse=True
        )
        arrays = (
            table["term"].combine_chunks(),
            id_indices,
            term_ids,
            table["idf"].to_numpy()[first_idx],
        )
        return self.lookup.frame.sparkSession.sparkContext.broadcast(arrays)


def find_terms(tokens: pa.Array, terms: pa.Array) -> pa.Array:
    """Return each token's index in the sorted ``terms``, or null if it is not found.

    Uses a vectorized binary search for the distinct tokens, because a hash table of the terms
    would have to be rebuilt for every batch.
    """
    if not len(terms):
        return pa.nulls(len(tokens), pa.int64())
    encoded = tokens.dictionary_encode()
    idx = np.zeros(len(encoded.dictionary), np.int64)
    for power in reversed(range(len(terms).bit_length())):
        probe = np.minimum(idx + (1 << power), len(terms) - 1)
        idx = np.where(pc.less_equal(terms.take(probe), encoded.dictionary), probe, idx)
    return pc.if_else(pc.equal(terms.take(idx), encoded.dictionary), idx, None).take(
        encoded.indices
    )


def _compute_raw_weights(
    tokens: pa.ListArray, lookup: tuple
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return unnormalized weights, each entry's count, and the rows whose first token is known."""
    terms, id_indices, term_ids, idfs = lookup
    matches = find_terms(tokens.flatten(), terms)
    rows = pc.list_parent_indices(tokens).to_numpy()
    is_known = matches.is_valid().to_numpy(zero_copy_only=False)
    row_starts = run_starts(rows)
    flat_indices = (
        rows[is_known] * len(term_ids) + id_indices[matches.drop_null().to_numpy()]
    )
    entries, occurrences = np.unique(flat_indices, return_counts=True)
    row_idx, id_idx = np.divmod(entries, len(term_ids))
    raw = SparseRows(
        len(tokens), row_idx, term_ids[id_idx], np.sqrt(occurrences) * idfs[id_idx]
    )
    return raw, occurrences, rows[row_starts[is_known[row_starts]]]


def _map_weights(
    tokenized: DataFrame, keys: list[str], broadcast_lookup: Broadcast
) -> DataFrame:
    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, occurrences, known_start_rows = _compute_raw_weights(
                batch["tokens"], broadcast_lookup.value
            )
            key_arrays = batch.select(keys).take(raw.rows).columns
            yield pa.record_batch(
                [*key_arrays, raw.term_ids, occurrences, raw.weights], schema.names
            )
            unmatched = batch.select(keys).take(
                np.delete(np.arange(len(batch)), known_start_rows)
            )
            nulls = pa.nulls(len(unmatched), pa.int64())
            ones = np.ones(len(unmatched), np.int64)
            placeholders = [nulls, ones, nulls.cast(pa.float64())]
            yield pa.record_batch(unmatched.columns + placeholders, schema.names)

    schema = extended_schema(
        tokenized, keys, "term_id long, occurrences long, weight double"
    )
    return tokenized.mapInArrow(compute_weights, schema)


def _make_vectorize_step(kept: list[str], broadcast_lookup: Broadcast) -> Step:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, _, _ = _compute_raw_weights(batch["tokens"], broadcast_lookup.value)
            normalized = raw._replace(
                weights=raw.weights / np.sqrt(raw.total(raw.weights**2))[raw.rows]
            )
            yield pa.record_batch(
                [*batch.select(kept).columns, *normalized.to_lists()],
                kept + VECTOR_COLUMNS,
            )

    return vectorize
