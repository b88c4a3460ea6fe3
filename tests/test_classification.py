import pytest

from tests import plain_clustering, small_model
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    name_of,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from topicloom.plans import classification, classification_sql
from topicloom.sources.models import read_published_model

JOBS = [
    (classification.classify_posts, classification_sql.CLASSIFIED_POSTS),
    (classification.serving_vectors, classification_sql.SERVING_VECTORS),
    (classification.serving_token_counts, classification_sql.SERVING_TOKEN_COUNTS),
    (classification.unknown_token_ranking, classification_sql.UNKNOWN_TOKEN_RANKING),
    (
        classification.classify_with_training_terms,
        classification_sql.CLASSIFIED_BY_TRAINING_TERMS,
    ),
    (
        classification.classify_across_shards,
        classification_sql.CLASSIFIED_ACROSS_SHARDS,
    ),
    (classification.cluster_migration, classification_sql.CLUSTER_MIGRATION),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=name_of)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job, sql", JOBS, ids=name_of)
def test_job_matches_reference_sql_on_edge_cases(spark, own_dir, job, sql):
    add_rows(own_dir, **small_model.TABLES)
    assert_matches_sql(job(spark, own_dir), own_dir, sql)


def test_handles_ties_and_unknown_terms(spark, own_dir):
    add_rows(own_dir, **small_model.TABLES)
    results = {
        row[0]: row[1:]
        for row in collect_rows(classification.classify_posts(spark, own_dir))
    }
    assert results[1] == ("ok", 7, 0.0)
    assert results[3] == results[5] == results[7] == ("no_known_terms", None, None)
    assert results[4] == ("ok", 5, 1.0)
    assert results[6] == ("ok", 7, 1.0)


def test_model_with_only_zero_vector_centers_assigns_no_clusters(spark, own_dir):
    add_rows(own_dir, **{**small_model.TABLES, "model_centroids": [(2, 3, 0, 0.0)]})
    status_counts = (
        classification.classify_posts(spark, own_dir)
        .groupBy("status", "cluster_id")
        .count()
    )
    assert_rows_equal(
        status_counts, [("no_model", None, 4), ("no_known_terms", None, 3)]
    )


def test_results_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, data_dir, limit_broadcasts
):
    limit_broadcasts(600_000)
    result = classification.classify_posts(spark, data_dir)
    assert_matches_sql(result, data_dir, classification_sql.CLASSIFIED_POSTS)


def test_approximate_results_do_not_depend_on_broadcast_limit(
    spark, data_dir, limit_broadcasts
):
    broadcast_rows = collect_rows(
        classification.approx_nearest_cluster(spark, data_dir)
    )
    limit_broadcasts(600_000)
    assert_rows_equal(
        classification.approx_nearest_cluster(spark, data_dir), broadcast_rows
    )


def test_posts_are_shuffled_once(spark, data_dir):
    plan = get_physical_plan(classification.classified_posts(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_approximate_search_is_within_tolerance(spark, data_dir):
    weights_sql = (
        f"SELECT post_id, term_id, weight FROM ({classification_sql.SERVING_VECTORS})"
    )
    vectors = plain_clustering.group_vectors_by_owner(
        collect_rows(run_sql(data_dir, weights_sql))
    )
    centers = plain_clustering.group_vectors_by_owner(
        collect_rows(read_published_model(spark, data_dir).centers)
    )
    cluster_ids, distances = plain_clustering.compute_distances(vectors, centers)
    result = classification.approx_nearest_cluster(spark, data_dir)
    statuses_sql = (
        f"SELECT post_id, status FROM ({classification_sql.CLASSIFIED_POSTS})"
    )
    assert_matches_sql(result.select("post_id", "status"), data_dir, statuses_sql)
    for post_id, _, cluster_id, score in collect_rows(result.filter("status = 'ok'")):
        assert score == pytest.approx(
            distances[post_id][cluster_ids.index(cluster_id)], abs=2e-9
        )
        assert score <= distances[post_id].min() + 0.01
