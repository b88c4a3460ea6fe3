import random
from collections import Counter
from math import comb, log
from statistics import fmean

import pytest

from tests import plain_clustering as plain
from tests import small_model
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    collect_rows,
    run_sql,
    read_stored_rows,
    make_vector_df,
)
from topicloom.operators.agreement import compute_agreement_metrics
from topicloom.operators.silhouettes import compute_silhouettes
from topicloom.plans.classification_sql import CLASSIFIED_POSTS
from topicloom.plans.evaluation import post_silhouettes, score_models_on_themes
from topicloom.plans.evaluation_sql import POST_SILHOUETTES


def reference_scores(cluster_theme_pairs):
    n = len(cluster_theme_pairs)
    contingency = Counter(cluster_theme_pairs)
    clusters, themes = (Counter(labels) for labels in zip(*cluster_theme_pairs))
    majority_counts = [
        max(count for (c, _), count in contingency.items() if c == cluster)
        for cluster in clusters
    ]
    mutual_info = sum(
        count / n * log(count * n / clusters[c] / themes[t])
        for (c, t), count in contingency.items()
    )
    entropy_sum = -sum(
        count / n * log(count / n) for count in [*clusters.values(), *themes.values()]
    )
    joint_pairs, cluster_pairs, theme_pairs = (
        sum(comb(count, 2) for count in counts.values())
        for counts in (contingency, clusters, themes)
    )
    expected_pairs = cluster_pairs * theme_pairs / comb(n, 2)
    ari = (joint_pairs - expected_pairs) / (
        (cluster_pairs + theme_pairs) / 2 - expected_pairs
    )
    return (
        n,
        len(clusters),
        sum(majority_counts) / n,
        2 * mutual_info / entropy_sum,
        ari,
    )


def test_latest_generation_scores_match_reference_metrics(spark, data_dir):
    theme_rows = sorted(
        row for row in read_stored_rows(data_dir, "post_themes") if row[2] is not None
    )
    themes = {post_id: theme for post_id, _, theme in theme_rows}
    labeled_rows = [
        row
        for row in collect_rows(run_sql(data_dir, CLASSIFIED_POSTS))
        if row[0] in themes
    ]
    scored_pairs = [
        (cluster, themes[post_id])
        for post_id, status, cluster, _ in labeled_rows
        if status == "ok"
    ]
    latest_scores = max(collect_rows(score_models_on_themes(spark, data_dir)))
    assert latest_scores[1:] == pytest.approx(
        (len(labeled_rows), *reference_scores(scored_pairs)), abs=1e-9
    )


def test_scoring_uses_latest_theme_and_returns_null_for_single_post(spark, own_dir):
    themes = [
        (1, at(0), "b"),
        (1, at(1), "a"),
        (1, at(2), None),
        (6, at(0), "a"),
        (6, at(0), "A"),
    ]
    add_rows(
        own_dir,
        **small_model.TABLES,
        post_themes=[*themes, (5, at(0), "c"), (9, at(0), "c")]
    )
    expected = [(1, 3, 1, 1, None, None, None), (2, 3, 2, 1, 1.0, 1.0, 1.0)]
    assert_rows_equal(score_models_on_themes(spark, own_dir), expected)


def test_agreement_metrics_on_boundary_cases(spark):
    perfect_match = [("apart", i, i, 1) for i in range(3)]
    independent = [
        ("crossed", cluster, label, 1) for cluster in range(2) for label in range(2)
    ]
    single_cluster = [("lumped", 0, label, 2) for label in range(2)]
    counts = spark.createDataFrame(
        perfect_match + independent + single_cluster,
        ["case", "cluster", "label", "count"],
    )
    assert_rows_equal(
        compute_agreement_metrics(counts, "case", "cluster", "label"),
        [
            ("apart", 3, 3, 1.0, 1.0, 1.0),
            ("crossed", 4, 2, 0.5, 0.0, -0.5),
            ("lumped", 4, 1, 0.5, 0.0, 0.0),
        ],
    )


def reference_silhouette(key, vectors, clusters):
    def mean_distance(cluster):
        other_keys = [
            other for other in vectors if clusters[other] == cluster and other != key
        ]
        cosines = [
            sum(w * vectors[other].get(t, 0) for t, w in vectors[key].items())
            for other in other_keys
        ]
        return round(1 - fmean(cosines), 9) if other_keys else None

    intra_dist = mean_distance(clusters[key])
    inter_dist, nearest_cluster = min(
        (mean_distance(c), c) for c in set(clusters.values()) - {clusters[key]}
    )
    score = (
        0.0
        if intra_dist is None or not max(intra_dist, inter_dist)
        else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    )
    return key, clusters[key], intra_dist, nearest_cluster, inter_dist, score


@pytest.mark.parametrize(
    "limit, tile",
    [(10**9, 20), (32 * 12, 10**6), (0, 20)],
    ids=["whole", "one tile", "tiles"],
)
def test_silhouettes_match_pairwise_reference(
    spark, limit_broadcasts, monkeypatch, limit, tile
):
    limit_broadcasts(limit)
    monkeypatch.setattr("topicloom.operators.center_tiles.TILE_ENTRIES", tile)
    rng = random.Random(0)
    vectors = [
        {term: rng.random() for term in rng.sample(range(14), 2)} for _ in range(60)
    ]
    clusters = rng.choices(range(8), [20, 1, 1, 2, 2, 3, 3, 9], k=60)
    # Add a singleton cluster with no shared terms, and duplicate vectors split across two clusters.
    vectors += [{98: 1.0, 99: 1.0}, *[{50: 1.0}] * 4]
    clusters = dict(enumerate([*clusters, 9, 10, 10, 11, 11]))
    vectors = dict(enumerate(map(plain.unit, vectors)))
    assignments_df = spark.createDataFrame(
        clusters.items(), "key long, cluster_id long"
    )
    actual = compute_silhouettes(
        make_vector_df(spark, vectors).join(assignments_df, "key"), "key"
    )
    assert_rows_equal(
        actual, [reference_silhouette(key, vectors, clusters) for key in vectors]
    )


def test_post_silhouettes_match_reference_sql(spark, data_dir):
    assert_matches_sql(post_silhouettes(spark, data_dir), data_dir, POST_SILHOUETTES)


@pytest.mark.parametrize(
    "n_posts", [9, 3, 0], ids=["odd rows", "one cluster", "no post"]
)
def test_post_silhouettes_match_reference_sql_on_small_inputs(spark, own_dir, n_posts):
    add_rows(
        own_dir,
        **{**small_model.TABLES, "posts": small_model.TABLES["posts"][:n_posts]}
    )
    assert_matches_sql(post_silhouettes(spark, own_dir), own_dir, POST_SILHOUETTES)
