import json
from collections import defaultdict

import pytest

from tests import small_model
from tests.support import (
    add_rows,
    assert_matches_sql,
    read_lines_by_file,
    name_of,
    collect_rows,
    run_sql,
)
from topicloom.plans import cluster_reports, cluster_reports_sql

JOBS = [
    (cluster_reports.cluster_words, cluster_reports_sql.CLUSTER_WORDS),
    (cluster_reports.cluster_top_words, cluster_reports_sql.CLUSTER_TOP_WORDS),
    (cluster_reports.describe_cluster_requests, cluster_reports_sql.DESCRIBED_CLUSTERS),
    (cluster_reports.cluster_sizes, cluster_reports_sql.CLUSTER_SIZES),
    (cluster_reports.cluster_exemplars, cluster_reports_sql.CLUSTER_EXEMPLARS),
    (cluster_reports.author_cluster_profile, cluster_reports_sql.AUTHOR_PROFILES),
    (cluster_reports.label_clusters_with_titles, cluster_reports_sql.CLUSTER_TITLES),
]
CLUSTER_FIVE = {
    "id": 5,
    "words": [{"word": "cat", "score": 0.4}, {"word": None, "score": 0.3}],
}


@pytest.mark.parametrize("job, sql", JOBS, ids=name_of)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job, sql", JOBS, ids=name_of)
def test_job_matches_reference_sql_on_edge_cases(spark, own_dir, job, sql):
    add_rows(own_dir, **small_model.TABLES)
    assert_matches_sql(job(spark, own_dir), own_dir, sql)


def test_writes_json_description_for_every_cluster(spark, own_dir, out_dir):
    add_rows(own_dir, **small_model.TABLES)
    cluster_reports.cluster_words(spark, own_dir, out_dir)
    descriptions = [
        json.loads(line) for lines in read_lines_by_file(out_dir) for line in lines
    ]
    assert sorted(cluster["id"] for cluster in descriptions) == [3, 5, 7, 8, 9]
    assert CLUSTER_FIVE in descriptions and {"id": 3, "words": []} in descriptions


def test_writes_response_for_every_request(spark, own_dir, out_dir):
    add_rows(own_dir, **small_model.TABLES)
    cluster_reports.describe_cluster_requests(spark, own_dir, out_dir)
    responses = [
        response
        for _, response in sorted(
            collect_rows(spark.read.parquet(f"{out_dir}/replies"))
        )
    ]
    assert list(map(json.loads, responses[:2])) == [
        CLUSTER_FIVE,
        {"id": 3, "words": []},
    ]
    assert responses[2:] == ["No Such Clusterid"] + ["bad_request"] * 3


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    scores = defaultdict(list)
    members_sql = (
        f"SELECT cluster_id, score FROM ({cluster_reports_sql.MEMBERS}) ORDER BY score"
    )
    for cluster_id, score in collect_rows(run_sql(data_dir, members_sql)):
        scores[cluster_id].append(score)
    report = collect_rows(
        cluster_reports.approx_cluster_score_quantiles(spark, data_dir)
    )
    assert {row[0]: row[1] for row in report} == {
        key: len(values) for key, values in scores.items()
    }
    for cluster_id, size, median, p90 in report:
        assert median <= p90
        for value, quantile in ((median, 0.5), (p90, 0.9)):
            assert any(
                abs(score - value) < 2e-9
                and abs(rank - quantile * size) <= 0.01 * size + 1
                for rank, score in enumerate(scores[cluster_id], start=1)
            )
