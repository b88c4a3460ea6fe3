"""Tests for SetSketch registers, and for near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    jaccard,
    reference_components,
    plain_shingles,
    generate_text,
    replace_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_rows
from topicloom.llm import near_dedup, set_sketch
from topicloom.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from topicloom.llm.queries import document_duplicates
from topicloom.llm.queries_sql import DOCUMENT_DUPLICATES

HASHES = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)


def reference_duplicate_groups(rows):
    shingles = {doc_id: plain_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if jaccard(shingles[a], shingles[b]) >= 0.75
    ]
    components = reference_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
            1,
        )
        for doc_id in shingles
    )


def test_sketches_are_mergeable_and_independent_of_batching():
    hash_sets = [HASHES[:1], HASHES[:40], HASHES[30:9000], HASHES[:9000], HASHES[:0]]
    single, small, large, union, empty = set_sketch.build_sketches(hash_sets, 200)
    assert (set_sketch.merge(small, large) == union).all()
    assert (set_sketch.build_sketches(hash_sets[:1], 200) == single).all()
    assert single.all() and not empty.any()


@pytest.mark.parametrize(
    "size, other, shared", [(8, 8, 7), (900, 300, 200), (9000, 9000, 0)]
)
def test_jaccard_estimate_is_within_tolerance(size, other, shared):
    left, right = set_sketch.build_sketches(
        [HASHES[:size], HASHES[size - shared :][:other]], 4096
    )
    estimate = set_sketch.estimate_jaccard(left, right, np.array(size), np.array(other))
    assert estimate == pytest.approx(shared / (size + other - shared), abs=0.02)


def test_groups_near_similarity_threshold_match_reference(spark):
    rng, texts = random.Random(1), []
    for seed, num_copies in enumerate([150, 20, 5, 2, 2, 2]):
        base_text = generate_text(seed, 100)
        edits = (rng.sample(range(100), rng.randint(1, 5)) for _ in range(num_copies))
        texts += [replace_words(base_text, *positions) for positions in edits]
    words = generate_text("edge", 104).split()
    texts += [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        texts[0].upper(),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        table(spark, enumerate(texts)), NearDedupSettings(block_docs=16)
    )
    assert sorted(collect_rows(groups_df)) == reference_duplicate_groups(
        list(enumerate(texts))
    )


def test_finds_duplicate_pairs_not_involving_a_bucket_head(
    spark, monkeypatch, limit_broadcasts
):
    def assign_single_bucket(sets, settings):
        return sets.filter("id > 0").selectExpr(
            "0L AS bucket", "id", "n_shingles", "0L AS head"
        )

    monkeypatch.setattr(near_dedup, "_bucket_members", assign_single_bucket)
    limit_broadcasts(0)
    rows = [(i, replace_words(generate_text(i % 9, 120), i)) for i in range(60)]
    groups_df = find_near_duplicate_groups(
        table(spark, rows), NearDedupSettings(block_docs=7)
    )
    assert sorted(collect_rows(groups_df)) == reference_duplicate_groups(rows)


def test_large_cluster_just_below_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    tiled_row_counts = []
    original_tiles = near_dedup._tiles

    def spy_on_tiles(members, sets):
        tiled_row_counts.append(members.rows)
        return original_tiles(members, sets)

    monkeypatch.setattr(near_dedup, "_tiles", spy_on_tiles)
    rows = [
        (i, f"{generate_text('common', 84)} {i} {generate_text(i, 17)}")
        for i in range(1500)
    ]
    rows.append((1500, replace_words(rows[-1][1], 101)))
    groups_df = find_near_duplicate_groups(
        table(spark, rows), NearDedupSettings(block_docs=32)
    )
    assert collect_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(1500, 1499)]
    # Each document shares about 13 buckets with all the other documents.
    assert sum(tiled_row_counts) < len(rows) / 10


def test_handles_short_empty_and_very_long_texts(spark):
    long_text = generate_text(1, 120_000)
    texts = [None, None, "", " \n", "A b", "a\tB ", "a b c", "É", "é", "a b", long_text]
    rows = list(enumerate([*texts, replace_words(long_text, 5, 70_000)], start=-3))
    assert sorted(
        collect_rows(find_near_duplicate_groups(table(spark, rows)))
    ) == reference_duplicate_groups(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_words(text, 7)),
        (3, "b"),
        (3, "a"),
        (4, "b"),
    ]
    rows += [(None, text), (5, None)]
    actual = collect_rows(
        drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    )
    expected = [(1, text), (3, "a"), (5, None), (None, text)]
    assert sorted(actual, key=repr) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_document_duplicates_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        document_duplicates(spark, data_dir), data_dir, DOCUMENT_DUPLICATES
    )
