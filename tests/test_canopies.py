"""Test parallel canopy center selection against a sequential reference implementation."""

import random

from pyspark.sql import functions as F

from tests import plain_clustering as plain
from tests.support import assert_rows_equal, collect_rows, make_vector_df
from topicloom.operators import canopy, independent_set
from topicloom.operators.canopy import CanopySettings, choose_centers, find_canopies
from topicloom.operators.vectors import store_vectors
from topicloom.workspace import measure_size


def test_parallel_independent_set_matches_sequential_greedy(spark):
    rng = random.Random(0)
    edges = {tuple(sorted(rng.sample(range(300), 2))) for _ in range(700)}
    edges |= {(7, neighbor) for neighbor in range(8, 100)} | {
        (i, i + 1) for i in range(300, 309)
    }
    selected = set()
    for node in range(310):
        if not any((earlier, node) in edges for earlier in selected):
            selected.add(node)
    graph = measure_size(spark.createDataFrame(list(edges), "earlier long, later long"))
    excluded = [node for (node,) in collect_rows(independent_set.left_out(graph))]
    assert sorted(excluded) == sorted(set(range(310)) - selected)


def test_centers_match_sequential_selection_and_duplicates_add_few_edges(
    spark, monkeypatch
):
    rng = random.Random(1)
    vectors = {
        key: dict.fromkeys(rng.sample(range(300), 3), 1.0) for key in range(2000)
    }
    vectors |= dict.fromkeys(range(2000, 3000), vectors[0])
    df = make_vector_df(spark, vectors)
    settings = CanopySettings(0.7, 0.7, wave_size=30)
    expected = []
    for _, key in sorted(
        collect_rows(df.select(F.xxhash64("key", F.lit(settings.seed)), "key"))
    ):
        if all(
            plain.distance(vectors[key], vectors[center]) >= 0.7 for center in expected
        ):
            expected.append(key)

    edge_counts = []
    original = independent_set.left_out
    monkeypatch.setattr(
        independent_set,
        "left_out",
        lambda graph: edge_counts.append(graph.rows) or original(graph),
    )
    centers = choose_centers(store_vectors(df), "key", settings)
    assert sorted(key for (key,) in collect_rows(centers.select("key"))) == sorted(
        expected
    )
    assert len(edge_counts) == 3 and sum(edge_counts) < len(vectors)


def test_canopies_are_unchanged_when_centers_exceed_broadcast_limit(
    spark, limit_broadcasts, monkeypatch
):
    rng = random.Random(2)
    vectors = {
        key: {term: rng.random() for term in rng.sample(range(200), 3)}
        for key in range(300)
    }
    stored = store_vectors(make_vector_df(spark, vectors))
    settings = CanopySettings(0.8, 0.5, wave_size=100)
    expected = find_canopies(stored, "key", settings)
    limit_broadcasts(32 * 10)
    monkeypatch.setattr("topicloom.operators.center_tiles.TILE_ENTRIES", 200)
    with monkeypatch.context() as patch:
        patch.setattr(type(stored.frame), "toArrow", None)
        tiled = find_canopies(stored, "key", settings)
    assert_rows_equal(tiled.coverage, collect_rows(expected.coverage))
    assert_rows_equal(tiled.means, collect_rows(expected.means))


def test_task_preaggregates_members_across_arrow_batches(spark, monkeypatch):
    vectors = {key: {key % 2: 1.0, 2 + key % 5: 0.1} for key in range(1000)}
    stored = store_vectors(make_vector_df(spark, vectors).coalesce(1))
    row_counts, original = [], canopy._added_up
    monkeypatch.setattr(
        canopy, "_added_up", lambda df: row_counts.append(df.count()) or original(df)
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        means = find_canopies(stored, "key", CanopySettings()).means
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_rows_equal(means.select("n_posts"), [(500,)] * 12)
    # One row per vector, one per entry of the two means, and one per canopy size.
    assert row_counts == [1000 + 12 + 2]
