import pytest

from tests import plain_clustering as plain
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    read_stored_rows,
)
from topicloom.operators.canopy import CanopySettings
from topicloom.plans import embeddings, embeddings_sql

EDGE_CASE_EMBEDDINGS = [
    (1, [1.0, 0.0], 1),
    (2, [1.0, 0.0], None),
    (3, [0.0, 2.0], 2),
    (4, [0.0, -2.0], 2),
    (5, [0.0, 0.0], 3),
    (6, [1.0, None], 3),
    (7, [float("nan"), 1.0], 3),
    (8, [float("inf"), 1.0], 3),
    (9, [1.0, 1.0, 1.0], 3),
    (10, [], 3),
    (11, None, 3),
]


@pytest.fixture(scope="module")
def vectors(data_dir):
    valid_rows = collect_rows(run_sql(data_dir, embeddings_sql.USABLE_EMBEDDINGS))
    return {vec_id: dict(enumerate(values)) for vec_id, _, values in valid_rows}


def test_nearest_labels_match_reference_sql(spark, data_dir):
    labels = embeddings.assign_embeddings(spark, data_dir)
    assert_matches_sql(labels, data_dir, embeddings_sql.NEAREST_LABELS)


def test_skips_invalid_embeddings_and_zero_vector_centers(spark, own_dir):
    add_rows(own_dir, embeddings=EDGE_CASE_EMBEDDINGS)
    labeled_rows = [(1, 1, 0.0), (2, 1, 0.0), (3, 1, 1.0), (4, 1, 1.0)]
    invalid_rows = [(vec_id, None, None) for vec_id in range(5, 12)]
    assert_rows_equal(
        embeddings.assign_embeddings(spark, own_dir), labeled_rows + invalid_rows
    )

    clustered = sorted(collect_rows(embeddings.cluster_embeddings(spark, own_dir)))
    assert (
        clustered[0][1:] == clustered[1][1:]
        and len({row[2] for row in clustered[:4]}) == 3
    )
    assert clustered[4:] == [(vec_id, False, None, None) for vec_id in range(5, 12)]


def test_clusters_have_nearly_converged(spark, data_dir, out_dir, vectors):
    result = embeddings.cluster_embeddings(spark, data_dir, out_dir)
    centers = plain.group_vectors_by_owner(
        collect_rows(spark.read.parquet(f"{out_dir}/centers").drop("n_posts"))
    )
    assignments = plain.assign(vectors, centers)
    keys = [key for (key,) in read_stored_rows(data_dir, "embeddings", "vec_id")]
    assert len(centers) == 8
    assert_rows_equal(
        result,
        [(key, key in vectors, *assignments.get(key, (None, None))) for key in keys],
    )

    next_assignments = plain.kmeans(vectors, centers, 1)[-1]
    assert sum(
        next_assignments[key][0] == assignments[key][0] for key in vectors
    ) >= 0.9 * len(vectors)


def test_canopy_seeded_clusters_match_reference_kmeans(spark, data_dir, vectors):
    result = collect_rows(embeddings.canopy_seeded_clusters(spark, data_dir))
    centers = {key: vectors[key] for key, is_center, _, _ in result if is_center}
    _, distances = plain.compute_distances(vectors, centers)
    assert all((distances[center] < 0.9).sum() == 1 for center in centers)
    assert all(row.min() < 0.9 for row in distances.values())
    expected = plain.kmeans(vectors, plain.canopy_means(vectors, centers, 0.95), 10)[-1]
    assert_rows_equal(
        result,
        [(key, key in centers, *assignment) for key, assignment in expected.items()],
    )


def test_canopies_do_not_depend_on_wave_size_or_broadcast_limit(
    spark, data_dir, limit_broadcasts
):
    small_wave_df, large_wave_df = (
        embeddings.canopy_seeded_clusters(
            spark, data_dir, CanopySettings(wave_size=size), 0
        )
        for size in (20, 10_000)
    )
    assert_rows_equal(small_wave_df, collect_rows(large_wave_df))
    limit_broadcasts(32 * 64 * 6)
    assert_rows_equal(
        embeddings.canopy_seeded_clusters(spark, data_dir, iterations=0),
        collect_rows(large_wave_df),
    )
