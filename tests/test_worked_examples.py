"""Run jobs on small synthetic datasets and compare the output with hand-computed results."""

from math import hypot, log, sqrt

import pytest

from tests import small_model
from tests.support import (
    add_rows,
    make_post_line_rows,
    make_post_rows,
    assert_rows_equal,
    at,
    name_of,
)
from topicloom.plans import (
    classification,
    cluster_reports,
    encyclopedia,
    ingestion,
    keywords,
    models,
    vocabulary,
)
from topicloom.streaming.posts import cluster_hourly_volume_stream


def idf(doc_count):
    return 1 + log(2_000_000 / (doc_count + 1))


DOG, CAT, PAIR = idf(0), idf(70), idf(4)
CAT_DOG_DISTANCE_TO_7 = 1 - DOG / hypot(DOG, CAT)
CAT_DISTANCE_TO_5 = 1 - 0.4 / hypot(0.4, 0.3, 0.0001)
FAILED_LOAD = ("error", None, None, None, None)

SMALL_MODEL_EXPECTED_ROWS = {
    classification.serving_vectors: [
        (1, 0, 2, sqrt(2) * DOG),
        (2, 0, 1, DOG),
        (2, 1, 1, CAT),
        (4, 4, 1, idf(2)),
        (6, 5, 1, idf(10**8)),
    ],
    classification.serving_token_counts: [
        (1, 3, 2, 2, 2),
        (2, 2, 2, 2, 2),
        (3, 2, 2, 2, 1),
        (4, 1, 1, 1, 1),
        (5, 1, 0, 0, 0),
        (6, 1, 1, 1, 1),
        (7, 0, 0, 0, 0),
    ],
    classification.unknown_token_ranking: [("Cat", 1, 1, True)],
    classification.classify_across_shards: [
        (1, 10, 8, 0.0, True),
        (2, 10, 8, CAT_DOG_DISTANCE_TO_7, True),
        (4, 10, 8, 1.0, True),
        (6, 10, 8, 1.0, True),
    ],
    classification.classify_with_training_terms: [
        (1, "ok", 7, 0.0, False),
        (2, "ok", 7, 1 - DOG / hypot(DOG, CAT, PAIR), False),
        (3, "ok", 5, CAT_DISTANCE_TO_5, True),
        (4, "ok", 5, 1.0, False),
        (5, "no_known_terms", None, None, False),
        (6, "ok", 7, 1.0, False),
        (7, "no_known_terms", None, None, False),
    ],
    classification.cluster_migration: [
        (2, 7, 1),
        (1, 7, 1),
        (None, 5, 1),
        (None, 7, 1),
        (None, None, 3),
    ],
    cluster_reports.cluster_top_words: [
        (5, 1, "cat", 0.4),
        (7, 1, "dog", 0.2),
        (8, 1, "dog", 0.2),
        (9, 1, "cat dog", 0.1),
    ],
    cluster_reports.cluster_sizes: [
        (5, 1, 0.25, 1.0, 1.0),
        (7, 3, 0.75, (CAT_DOG_DISTANCE_TO_7 + 1) / 3, 1.0),
        *((cluster_id, 0, 0.0, None, None) for cluster_id in (3, 8, 9)),
    ],
    cluster_reports.cluster_exemplars: [
        (5, 1, 4, 1.0, "centreless"),
        (7, 1, 1, 0.0, "dog, hound!"),
        (7, 2, 2, CAT_DOG_DISTANCE_TO_7, "cat dog"),
        (7, 3, 6, 1.0, "everywhere"),
    ],
    cluster_reports.author_cluster_profile: [
        (100, 2, 1, 7, 2, 2 / 3),
        (200, 1, 1, 5, 1, 1.0),
    ],
    cluster_reports.label_clusters_with_titles: [
        (5, 1, "Cat", CAT_DISTANCE_TO_5),
        (7, 1, "Dog", 0.0),
    ],
    models.model_load_report: [
        (1, 2, 2, 2, 0, 0, 0, 0, True),
        (2, 7, 5, 5, 1, 0, 1, 1, True),
        (3, 1, 0, 0, 1, 0, 0, 0, False),
    ],
    models.load_worker_shards: [
        (1, 10, *FAILED_LOAD),
        (2, 10, "loaded", 7, 5, 2, "7 9"),
        (3, 10, "loaded", 7, 5, 1, "8"),
        (4, 10, *FAILED_LOAD),
        (5, 11, "loaded", 7, 5, 2, "3 8"),
        (6, 12, "loaded", 1, 0, 0, ""),
        (7, 12, *FAILED_LOAD),
    ],
    models.shard_coverage: [
        (3, 1, "ok"),
        (8, 2, "overlap"),
        (404, 1, "unknown"),
        *((cluster_id, 0, "unserved") for cluster_id in (5, 7, 9)),
    ],
    models.match_clusters_across_generations: [
        (3, None, None),
        (5, 1, 1 - 0.4 / hypot(0.4, 0.0001)),
        (7, 2, 0.0),
        (8, 2, 0.0),
        (9, None, None),
    ],
    cluster_hourly_volume_stream: [(at(0).date(), 0, 7, 2), (at(0).date(), 1, 7, 1)],
}

ENCYCLOPEDIA_TABLES = {
    "word_lexicon": [("the", "DT", True), ("cats", "NNS", False)],
    "service_requests": [
        (1, at(0), "POST", "/addtopic", None, "the cats purr, Cats!"),
        (2, at(0), "GET", "/addtopic", "topic=purr", None),
        (3, at(0), "POST", "/query", None, "dogs"),
    ],
    "wiki_pages": [
        (1, "Cat", at(0), "😀 cat Cat"),
        (2, "Cats purring", at(0), None),
        (3, "CATALAN", at(0), "Catalan"),
        (4, "Scat", at(0), "Scat"),
    ],
    "api_replies": [
        (1, at(0), "opensearch", "cat", '["cat", []]'),
        (2, at(0), "opensearch", "purr", '["purr", ['),
    ],
}

ENCYCLOPEDIA_EXPECTED_ROWS = {
    keywords.request_topics: [
        (1, "word", 1, "cat"),
        (1, "word", 2, "purr"),
        (1, "pair", 1, "cats purr"),
        (1, "pair", 2, "purr cats"),
        (2, "word", 1, "purr"),
    ],
    encyclopedia.search_topic_titles: [
        ("cat", 1, "CATALAN", 3),
        ("cat", 2, "Cat", 1),
        ("cat", 3, "Cats purring", 2),
        ("cats purr", 1, "Cats purring", 2),
    ],
    encyclopedia.find_title_in_text: [(1, 6, 2), (2, -1, -1), (3, -1, 0), (4, 0, 0)],
    encyclopedia.pending_topic_searches: [
        ("purr", 2, 1, "search=purr"),
        ("cats purr", 1, 0, "search=cats+purr"),
        ("purr cats", 1, 0, "search=purr+cats"),
    ],
}

URLS = {
    "https://host.example/a/b?x=1&x=2&y#z?w=1": ("/a/b", "x=1&x=2&y", 2),
    "http://host.example?a=1?b=%": ("", "b=%", 1),
    "http://host.example": ("", None, 0),
    "svn+ssh://host/a?": ("svn+ssh://host/a", "", 0),
    " /A%20b ": (" /A%20b ", None, 0),
    None: (None, None, None),
}


@pytest.mark.parametrize("job", SMALL_MODEL_EXPECTED_ROWS, ids=name_of)
def test_job_output_on_small_model(spark, own_dir, job):
    add_rows(own_dir, **small_model.TABLES)
    assert_rows_equal(job(spark, own_dir), SMALL_MODEL_EXPECTED_ROWS[job])


@pytest.mark.parametrize("job", ENCYCLOPEDIA_EXPECTED_ROWS, ids=name_of)
def test_job_output_on_small_encyclopedia(spark, own_dir, job):
    add_rows(own_dir, **ENCYCLOPEDIA_TABLES)
    assert_rows_equal(job(spark, own_dir), ENCYCLOPEDIA_EXPECTED_ROWS[job])


def test_bigram_likelihood_keeps_only_significant_bigrams(spark, own_dir):
    add_rows(
        own_dir,
        posts=make_post_rows(["New York"] * 20 + ["a b", "a c", "d b", "d c"] * 5),
    )
    assert_rows_equal(
        vocabulary.bigram_likelihood(spark, own_dir), [("new", "york", 20, 80 * log(2))]
    )


def test_replayed_file_reports_no_new_ids(spark, own_dir):
    line_1 = '{"id": 1, "text": "a"}'
    line_2 = '{"id": 2, "text": "b"}'
    lines = make_post_line_rows(
        [line_1, line_1, line_2, "{"], "z"
    ) + make_post_line_rows([line_2], "replay", hours=1)
    add_rows(own_dir, post_lines=lines)
    expected = [("z", 4, 3, 1, 2, 2), ("replay", 1, 1, 0, 1, 0)]
    assert_rows_equal(ingestion.landing_file_report(spark, own_dir), expected)


def test_urls_are_split_without_normalization(spark, own_dir):
    add_rows(own_dir, pages=[(page_id, url, None) for page_id, url in enumerate(URLS)])
    expected = [(page_id, *parts) for page_id, parts in enumerate(URLS.values())]
    assert_rows_equal(keywords.split_urls(spark, own_dir), expected)
