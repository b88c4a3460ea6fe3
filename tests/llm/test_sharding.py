"""Tests that balanced label propagation produces evenly sized shards with a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_rows, read_stored_rows
from topicloom.llm.queries import document_shards
from topicloom.llm.sharding import ShardingSettings, assign_shards

DOCS = "doc_id long, size long"
LINKS = "doc_id long, other_id long"


def get_shard_sizes_and_assignments(rows):
    """Assert that slots are contiguous, then return each shard's size and each document's shard."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, shard, slot in rows:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes, {doc_id: shard for doc_id, _, shard, _ in rows}


def test_colocates_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(1)
    docs = [(i, rng.randint(5, 15)) for i in range(1200)]
    edges = [
        (i, i // 12 * 12 + rng.randrange(12)) for i in range(1200) for _ in range(4)
    ]
    input_dfs = table(spark, docs, DOCS), table(spark, edges, LINKS)
    shard_sizes, shard_by_doc = get_shard_sizes_and_assignments(
        collect_rows(assign_shards(*input_dfs, ShardingSettings(4, rounds=5)))
    )
    assert len(shard_by_doc) == len(docs)
    assert max(shard_sizes.values()) <= 1.01 * shard_sizes.total() / 4 + 15
    # A random assignment cuts 69% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)


@pytest.mark.parametrize(
    "cliques, members, room, moves",
    [(3, 4, 8, 12), (2, 5, 6, 1)],
    ids=["roomy", "tight"],
)
def test_edge_cut_is_globally_optimal_with_spare_capacity_and_locally_optimal_otherwise(
    spark, caplog, cliques, members, room, moves
):
    ids = range(cliques * members)
    edges = [(a, b) for a, b in combinations(ids, 2) if a // members == b // members]
    edges += [(clique_start, ids[clique_start - 1]) for clique_start in ids[::members]]
    input_dfs = table(spark, [(i, 10) for i in ids], DOCS), table(spark, edges, LINKS)
    settings = ShardingSettings(2, slack=(room + 0.1) / (len(ids) / 2) - 1)
    shard_sizes, shard_by_doc = get_shard_sizes_and_assignments(
        collect_rows(assign_shards(*input_dfs, settings))
    )
    assert max(shard_sizes.values()) <= 10 * room and "settled" not in caplog.text

    def count_cut_edges(assignment):
        return sum(assignment[a] != assignment[b] for a, b in edges)

    feasible = (
        assignment
        for assignment in product(range(2), repeat=len(ids))
        if max(Counter(assignment).values()) <= room
    )
    assert count_cut_edges(shard_by_doc) == min(
        count_cut_edges(assignment)
        for assignment in feasible
        if sum(assignment[i] != shard_by_doc[i] for i in ids) <= moves
    )


def test_logs_when_round_limit_is_reached_before_convergence(spark, caplog):
    docs = [(i, 1) for i in range(200)]
    edges = [(i, i // 5 * 5) for i in range(200)]
    input_dfs = table(spark, docs, DOCS), table(spark, edges, LINKS)
    assert assign_shards(*input_dfs, ShardingSettings(4, rounds=0)).count() == len(docs)
    assert "haven't settled after 0 rounds" in caplog.text


def test_splits_component_larger_than_a_shard(spark):
    docs = [(i, 10) for i in range(3000)]
    edges = [(i, 0) for i in range(1000)]
    assignments_df = assign_shards(
        table(spark, docs, DOCS), table(spark, edges, LINKS), ShardingSettings(10)
    )
    shard_sizes, shard_by_doc = get_shard_sizes_and_assignments(
        collect_rows(assignments_df)
    )
    assert 2950 <= min(shard_sizes.values()) <= max(shard_sizes.values()) <= 3040
    assert sum(shard_by_doc[i] == shard_by_doc[0] for i in range(1000)) >= 300


def test_handles_edge_case_rows_regardless_of_input_order(spark):
    docs = [(1, 5), (1, 5), (2, None), (3, -4), (None, 7), (4, 10**12), (5, 1)]
    edges_df = table(spark, [(1, 1), (1, None), (1, 99), (2, 3), (3, 2)], LINKS)
    docs_dfs = [
        with_conflicting_columns(table(spark, rows, DOCS))
        for rows in (docs, docs[::-1])
    ]
    first_run, second_run = (
        set(collect_rows(assign_shards(df, edges_df, ShardingSettings(3))))
        for df in docs_dfs
    )
    assert first_run == second_run
    assert {row[:2] for row in first_run} == {
        (1, 10),
        (2, 0),
        (3, 0),
        (None, 7),
        (4, 10**12),
        (5, 1),
    }
    assert set(get_shard_sizes_and_assignments(first_run)[0]) <= {0, 1, 2}


def test_handles_empty_input(spark):
    assert (
        assign_shards(
            table(spark, [], DOCS), table(spark, [], LINKS), ShardingSettings(3)
        ).count()
        == 0
    )


def test_colocates_identical_texts_in_shared_dataset(spark, data_dir):
    assignments_df = document_shards(spark, data_dir, ShardingSettings(8))
    shard_sizes, shard_by_doc = get_shard_sizes_and_assignments(
        collect_rows(assignments_df.select("doc_id", "size", "shard", "slot"))
    )
    stored_rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    texts = {doc_id: (text or "").encode() for doc_id, text in stored_rows}
    assert set(collect_rows(assignments_df.select("doc_id", "size", "text_crc32"))) == {
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(text, shard_by_doc[doc_id]) for doc_id, text in texts.items()}) == len(
        set(texts.values())
    )
    assert max(shard_sizes.values()) < 1.05 * min(shard_sizes.values())
