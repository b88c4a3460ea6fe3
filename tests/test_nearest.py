import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain_clustering as plain
from tests.support import (
    assert_rows_equal,
    metered,
    get_physical_plan,
    collect_rows,
    make_vector_df,
)
from topicloom.operators.nearest import Centers, find_nearest_centers
from topicloom.operators.vectors import explode_vectors
from topicloom.workspace import measure_size, snapshot


def random_vectors(count, size, seed):
    """Generate sparse vectors with a few common terms, many rare terms and mixed-sign weights."""
    rng = random.Random(seed)
    return {
        key: {
            int(rng.paretovariate(0.5)): rng.choice([1, 1, 1, -1]) * rng.random() ** 4
            for _ in range(size)
        }
        for key in range(count)
    }


VECTORS = random_vectors(300, 6, seed=1) | {300: {-5: 1.0}}
CENTERS = random_vectors(40, 200, seed=2)
CENTERS |= {-1: {1: 0.0}, 50: CENTERS[7], 2**40: VECTORS[0]}


def make_centers(spark, centers):
    rows = [
        (cluster_id, *entry)
        for cluster_id, center in centers.items()
        for entry in center.items()
    ]
    entries_df = spark.createDataFrame(
        rows, "cluster_id long, term_id long, weight double"
    )
    return Centers(measure_size(entries_df))


@pytest.fixture(
    params=[(10**9, 4096), (20_000, 4096), (20_000, 10), (8_000, 10)],
    ids=["whole", "shards", "heavy entries", "heavy entries of shards"],
)
def any_size(request, limit_broadcasts, monkeypatch):
    """Vary the size limits so the small test centers exercise every code path used for large ones."""
    broadcast_limit, entries_per_center = request.param
    limit_broadcasts(broadcast_limit)
    monkeypatch.setattr(
        "topicloom.operators.nearest.ENTRIES_PER_CENTER", entries_per_center
    )


def test_search_matches_brute_force(spark, any_size):
    centers = make_centers(spark, CENTERS)
    vectors_df = make_vector_df(spark, VECTORS | {301: {}})
    expected_nearest = [
        (key, *assignment) for key, assignment in plain.assign(VECTORS, CENTERS).items()
    ]
    assert_rows_equal(
        centers.nearest(vectors_df, ["key"]), [*expected_nearest, (301, None, None)]
    )

    cluster_ids, distances = plain.compute_distances(VECTORS, CENTERS)
    expected_similar = [
        (key, cluster_id, float(1 - distance))
        for key, row in distances.items()
        for cluster_id, distance in zip(cluster_ids, row)
        if distance < 0.7
    ]
    assert_rows_equal(centers.similar(vectors_df, ["key"], above=0.3), expected_similar)


@pytest.fixture(scope="module")
def tolerant_answers(spark):
    vectors_df = make_vector_df(spark, VECTORS)
    return collect_rows(
        make_centers(spark, CENTERS).nearest(vectors_df, ["key"], tolerance=0.05)
    )


def test_member_sums_and_approximate_search(spark, tolerant_answers, any_size):
    centers = make_centers(spark, CENTERS)
    vectors_df = make_vector_df(spark, VECTORS)
    assignments = plain.assign(VECTORS, CENTERS)
    sums = Counter()
    for key, vector in VECTORS.items():
        for term, weight in [*plain.unit(vector).items(), (None, 1.0)]:
            sums[assignments[key][0], term] += weight
    assert_rows_equal(
        centers.member_sums(vectors_df, ["key"]),
        [(*group_key, sums[group_key]) for group_key in sums],
    )

    cluster_ids, distances = plain.compute_distances(VECTORS, CENTERS)
    actual = collect_rows(centers.nearest(vectors_df, ["key"], tolerance=0.05))
    assert len(actual) == len(VECTORS)
    assert_rows_equal(actual, tolerant_answers)
    for key, cluster_id, distance in actual:
        assert distance == pytest.approx(
            distances[key][cluster_ids.index(cluster_id)], abs=2e-9
        )
        assert distance <= distances[key].min() + 0.05


def test_vectors_matching_only_low_weight_entries_avoid_cross_join(
    spark, limit_broadcasts, monkeypatch
):
    centers = {i: {-1 - i: 1.0, i: 0.001, i + 1: 0.002} for i in range(200)}
    vectors = {i: {i % 250: -1.0 if i % 2 else 1.0} for i in range(500)}
    snapshot_row_counts = []

    def spy_snapshot(*args, **kwargs):
        result = snapshot(*args, **kwargs)
        snapshot_row_counts.append(result.rows)
        return result

    limit_broadcasts(32 * 250)
    monkeypatch.setattr("topicloom.operators.nearest.ENTRIES_PER_CENTER", 1)
    monkeypatch.setattr("topicloom.operators.nearest.snapshot", spy_snapshot)
    center_index = make_centers(spark, centers)
    vectors_df = make_vector_df(spark, vectors)
    assignments = plain.assign(vectors, centers)
    assert_rows_equal(
        center_index.nearest(vectors_df, ["key"]),
        [(key, *assignments[key]) for key in vectors],
    )
    counts_df = (
        center_index.member_sums(vectors_df, ["key"])
        .filter("term_id IS NULL")
        .drop("term_id")
    )
    assert dict(collect_rows(counts_df)) == Counter(
        cluster_id for cluster_id, _ in assignments.values()
    )
    assert max(snapshot_row_counts) == len(vectors)


def test_shared_terms_do_not_shuffle_vector_center_pairs(
    spark, limit_broadcasts, monkeypatch
):
    # All centers and vectors share five terms whose weights are too low to be broadcast.
    rng = random.Random(5)
    centers = {
        i: {-1 - i: 99.0, **{term: rng.random() for term in range(5)}}
        for i in range(200)
    }
    vectors = {i: {term: rng.random() for term in range(5)} for i in range(1000)}
    limit_broadcasts(32 * 250)
    monkeypatch.setattr("topicloom.operators.nearest.ENTRIES_PER_CENTER", 1)
    center_index = make_centers(spark, centers)
    vectors_df = make_vector_df(spark, vectors)
    with metered(spark) as metrics:
        actual = collect_rows(center_index.nearest(vectors_df, ["key"]))
    assert_rows_equal(
        actual,
        [
            (key, *assignment)
            for key, assignment in plain.assign(vectors, centers).items()
        ],
    )
    assert metrics["rows_shuffled"] < 10 * len(vectors)


@pytest.mark.parametrize("tile_entries", [10**6, 150], ids=["one tile", "many tiles"])
def test_tiled_search_finds_nearest_center_without_collecting_to_driver(
    spark, limit_broadcasts, monkeypatch, tile_entries
):
    limit_broadcasts(0)
    monkeypatch.setattr("topicloom.operators.center_tiles.TILE_ENTRIES", tile_entries)
    centers = {
        cluster_id: CENTERS[cluster_id] for cluster_id in CENTERS if cluster_id >= 0
    }
    entries = explode_vectors(
        make_vector_df(spark, centers), F.col("key").alias("cluster_id")
    )
    entries = measure_size(entries)
    vectors_df = make_vector_df(spark, VECTORS)
    with monkeypatch.context() as patch:
        patch.setattr(type(vectors_df), "toArrow", None)
        result_df = find_nearest_centers(vectors_df, ["key"], entries)
    assert_rows_equal(
        result_df,
        [
            (key, *assignment)
            for key, assignment in plain.assign(VECTORS, centers).items()
        ],
    )
    assert_rows_equal(find_nearest_centers(vectors_df.limit(0), ["key"], entries), [])


def test_search_with_broadcast_centers_does_not_shuffle(spark):
    result_df = make_centers(spark, CENTERS).nearest(
        make_vector_df(spark, VECTORS), ["key"]
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_distances_equal_to_nine_decimals_are_tied(spark):
    centers = make_centers(spark, {1: {0: 1.0, 1: 1.0 + 1e-11}, 2: {0: 1.0, 1: 1.0}})
    result_df = centers.nearest(make_vector_df(spark, {0: {0: 1.0}}), ["key"])
    assert_rows_equal(result_df, [(0, 1, 0.292893219)])
