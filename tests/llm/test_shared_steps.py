"""Tests for connected components, prefix sums, range lookups and batch chunking."""

import random
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import reference_components, table
from tests.support import collect_rows
from topicloom.llm.batches import CHUNK_BYTES, pieces
from topicloom.llm.components import connected_components
from topicloom.llm.ordering import range_index, with_group_prefix_sum


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-50, 250), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (3000, 3001),
    ] * 2
    components_df = connected_components(
        table(spark, [*edges, (7, 7), (None, 3000)], "a long, b long")
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(collect_rows(components_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_group_prefix_sums_are_contiguous_and_ordered_by_rank(spark):
    rows = [(key, key % 3 == 0, key % 4, key % 7 + 1) for key in range(900)]
    df = table(spark, rows, "key long, hot boolean, tier int, value long")
    actual = collect_rows(
        with_group_prefix_sum(df, len(rows), F.col("value"), "key", "hot", "tier")
    )
    for group in (True, False):
        group_rows = [
            (prefix_sum, tier, value)
            for hot, tier, _, value, prefix_sum in actual
            if hot == group
        ]
        prefix_sums, tiers, values = zip(*sorted(group_rows))
        assert prefix_sums == tuple(accumulate(values, initial=0))[:-1]
        assert list(tiers) == sorted(tiers)


def test_range_index_selects_last_of_duplicate_boundaries(spark):
    result_df = spark.range(-1, 11).select(range_index([0, 3, 3, 4, 9], F.col("id")))
    assert [index for (index,) in collect_rows(result_df)] == [
        0,
        0,
        0,
        0,
        2,
        3,
        3,
        3,
        3,
        3,
        4,
        4,
    ]


def test_chunks_cover_all_rows_and_have_bounded_size():
    texts = pa.array([b"x" * (CHUNK_BYTES // 3), None, b"y" * 3 * CHUNK_BYTES, b""] * 3)
    chunks = [texts[row_slice].to_pylist() for row_slice in pieces(texts)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(
        sum(len(text or b"") for text in chunk[:-1]) <= CHUNK_BYTES for chunk in chunks
    )
