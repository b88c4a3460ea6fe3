"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from topicloom.llm.batches import pieces, encode_utf8
from topicloom.llm.set_sketch import mix64

SHINGLES_PER_BUCKET = 1 << 20
COLUMN_BATCH_SIZE = 4096


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``shingle_size`` words.

    A shorter text yields a single shingle, and a text without words yields none. Words are split
    on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles = mix64(shingles) + word_hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two shingle sets."""
    if not len(left):
        return 0
    return int(
        np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
    )


def pairwise_overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the ``overlap`` matrix between the sets indexed by ``left`` and by ``right``."""
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    set_ids = set_ids[is_shared[shingle_ids]]
    shingle_ids = shingle_ids[is_shared[shingle_ids]]
    batch_ids, columns = np.divmod(
        is_shared.cumsum()[shingle_ids] - 1, COLUMN_BATCH_SIZE
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for in_batch in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
        incidence = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
        incidence[set_ids[in_batch], columns[in_batch]] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def count_unique_shingles(
    texts: DataFrame, n_shingles: int, shingle_size: int
) -> DataFrame:
    """Count the shingles of each ``text`` that occur in no other row, as ``(id, n_unique)``.

    Ids without unique shingles are omitted. The ``n_shingles`` shingles of all texts are
    hash-partitioned into buckets of bounded size and shuffled as arrays. A shingle that repeats
    within a batch slice is shuffled only once, with a null id.
    """
    n_buckets = max(
        n_shingles // SHINGLES_PER_BUCKET + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice] for batch in batches for row_slice in pieces(batch["text"])
        ):
            sets = [
                shingle_set(text, shingle_size) for text in rows["text"].to_pylist()
            ]
            doc_ids = rows["id"].to_numpy().repeat([len(shingles) for shingles in sets])
            hashes = np.concatenate(sets).view(np.int64)
            hashes, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            doc_ids = pa.array(doc_ids[first_indices], mask=counts > 1)
            entries = pa.table(
                {"lane": hashes % n_buckets, "hash": hashes, "id": doc_ids}
            )
            by_bucket = entries.group_by("lane", use_threads=False)
            yield from by_bucket.aggregate(
                [("hash", "list"), ("id", "list")]
            ).to_batches()

    def count_unique_in_bucket(bucket: pa.Table) -> pa.Table:
        hashes, doc_ids = (
            bucket[name].combine_chunks().flatten() for name in ("hash_list", "id_list")
        )
        _, first_indices, counts = np.unique(
            hashes.to_numpy(), return_index=True, return_counts=True
        )
        singleton_doc_ids = (
            doc_ids.take(first_indices[counts == 1]).drop_null().to_numpy()
        )
        return pa.table(
            list(np.unique(singleton_doc_ids, return_counts=True)), ["id", "n_unique"]
        )

    encoded = texts.select("id", encode_utf8("text").alias("text"))
    bucketed = encoded.mapInArrow(
        bucket_shingles, "lane long, hash_list array<long>, id_list array<long>"
    )
    partial_counts = bucketed.groupBy("lane").applyInArrow(
        count_unique_in_bucket, "id long, n_unique long"
    )
    return partial_counts.groupBy("id").agg(F.sum("n_unique").alias("n_unique"))
