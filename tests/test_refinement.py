from collections import Counter
from statistics import fmean

import pytest

from tests import plain_clustering as plain
from tests import small_model
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from topicloom.operators.canopy import CanopySettings
from topicloom.plans import classification_sql, refinement, refinement_sql
from topicloom.sources.models import read_published_model


def serving_vectors(folder):
    query = (
        f"SELECT post_id, term_id, weight FROM ({classification_sql.SERVING_VECTORS})"
    )
    return plain.group_vectors_by_owner(collect_rows(run_sql(folder, query)))


@pytest.fixture(scope="module")
def history(spark, data_dir):
    centers = plain.group_vectors_by_owner(
        collect_rows(read_published_model(spark, data_dir).centers)
    )
    return plain.kmeans(serving_vectors(data_dir), centers, 10)


def test_kmeans_step_matches_sql_and_assigns_posts_once(spark, data_dir):
    centers_df = refinement.kmeans_step(spark, data_dir)
    assert_matches_sql(centers_df, data_dir, refinement_sql.UPDATED_CENTERS)
    assert (
        get_physical_plan(centers_df)
        .partition("Initial Plan")[0]
        .count("MapInArrow assign")
        == 1
    )


def test_kmeans_step_matches_sql_on_edge_cases(spark, own_dir):
    add_rows(own_dir, **small_model.TABLES)
    centers_df = refinement.kmeans_step(spark, own_dir)
    assert_matches_sql(centers_df, own_dir, refinement_sql.UPDATED_CENTERS)


def test_completed_warm_start_is_not_resumed_on_new_posts(spark, own_dir, out_dir):
    add_rows(own_dir, **small_model.TABLES)
    refinement.kmeans_warm_start(spark, own_dir, out_dir, iterations=1)
    add_rows(own_dir, posts=[(8, None, None, at(0), "dog dog cat")])
    rerun_rows = collect_rows(
        refinement.kmeans_warm_start(spark, own_dir, out_dir, iterations=1)
    )
    assert_rows_equal(
        refinement.kmeans_warm_start(spark, own_dir, iterations=1), rerun_rows
    )


def test_convergence_trace_matches_reference_kmeans(spark, data_dir, history):
    expected = []
    for iteration, (previous, current) in enumerate(
        zip([history[0], *history], history[:10]), start=1
    ):
        sizes = Counter(cluster for cluster, _ in current.values())
        n_reassigned = sum(
            previous[post_id][0] != current[post_id][0] for post_id in current
        )
        cost = fmean(distance for _, distance in current.values())
        expected.append(
            (iteration, cost, n_reassigned, len(sizes), max(sizes.values()))
        )
    assert_rows_equal(refinement.kmeans_convergence(spark, data_dir), expected)


def test_canopy_centers_are_separated_and_cover_every_post(spark, data_dir, out_dir):
    vectors = serving_vectors(data_dir)
    result = collect_rows(refinement.canopy_posts(spark, data_dir, out_dir))
    centers = {center: vectors[center] for _, center, _, _ in result}
    center_ids, distances = plain.compute_distances(vectors, centers)
    assert all((distances[center] < 0.9).sum() == 1 for center in centers)
    assert all(row.min() < 0.9 for row in distances.values())
    expected = [
        (post_id, center_ids[row.argmin()], float(row.min()), int((row < 0.95).sum()))
        for post_id, row in distances.items()
    ]
    assert_rows_equal(result, expected)

    means = plain.canopy_means(vectors, centers, 0.95)
    expected_centers = [
        (center, *entry) for center, mean in means.items() for entry in mean.items()
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/centers").drop("n_posts"), expected_centers
    )


def test_canopy_settings_reject_loose_threshold_below_tight():
    with pytest.raises(ValueError):
        CanopySettings(loose=0.5, tight=0.9)
