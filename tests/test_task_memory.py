"""A task's peak memory must not grow with the number of words in its partition."""

import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import small_model
from tests.support import (
    add_rows,
    make_post_rows,
    assert_matches_sql,
    at,
    get_physical_plan,
)
from topicloom.operators import markov
from topicloom.operators.knowledge import article_texts, summarize_pages
from topicloom.plans import (
    classification,
    classification_sql,
    evaluation,
    keywords,
    vocabulary,
    vocabulary_sql,
)
from topicloom.sources.tables import read_table


@pytest.fixture
def tables(own_dir):
    add_rows(own_dir, **small_model.TABLES)
    return own_dir


def get_hash_aggregate_keys(df):
    """Return the grouping column names of every HashAggregate in the physical plan."""
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", get_physical_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(keys)))


def test_token_counts_do_not_hash_aggregate_by_term(spark, tables):
    counts_df = classification.serving_token_counts(spark, tables)
    assert "term" not in get_hash_aggregate_keys(counts_df)
    assert_matches_sql(counts_df, tables, classification_sql.SERVING_TOKEN_COUNTS)


LONG_TEXT = "lantern harbour " * 60


@pytest.fixture
def small_portions(own_dir, monkeypatch):
    """Write a lexicon and set the target partition size to about five times ``LONG_TEXT``."""
    add_rows(own_dir, word_lexicon=[("the", "DT", True)])
    monkeypatch.setattr("topicloom.operators.layout.PORTION_BYTES", 5 * len(LONG_TEXT))


def max_count_per_task(df, key):
    counts_df = df.groupBy(F.spark_partition_id()).agg(F.count_distinct(key))
    return max(count for _, count in counts_df.collect())


def test_keyword_ranking_bounds_posts_per_task(spark, own_dir, small_portions):
    add_rows(own_dir, posts=make_post_rows([LONG_TEXT] * 200))
    assert max_count_per_task(keywords.post_keywords(spark, own_dir), "post_id") <= 15


def test_word_counts_do_not_hash_aggregate_by_word(spark, tables):
    counts_df = vocabulary.post_word_counts(spark, tables)
    assert "word" not in get_hash_aggregate_keys(counts_df)
    assert_matches_sql(counts_df, tables, vocabulary_sql.POST_WORD_COUNTS)


def test_serving_weights_do_not_hash_aggregate_by_term(spark, tables):
    weights_df = classification.serving_vectors(spark, tables)
    assert "term_id" not in get_hash_aggregate_keys(weights_df)
    assert_matches_sql(weights_df, tables, classification_sql.SERVING_VECTORS)


def add_long_pages(folder):
    add_rows(
        folder,
        wiki_pages=[
            (page_id, f"Page {page_id}", at(0), LONG_TEXT) for page_id in range(200)
        ],
    )


def test_summarization_bounds_pages_per_task(spark, own_dir, small_portions):
    add_long_pages(own_dir)
    texts_df = article_texts(read_table(spark, own_dir, "wiki_pages"))
    summaries_df = summarize_pages(
        texts_df, keywords.keyword_extractor(spark, own_dir), "both"
    )
    assert max_count_per_task(summaries_df, "page_id") <= 15


def test_each_classification_uses_one_python_worker(spark, tables):
    classified_twice_df = classification.classify_with_training_terms(spark, tables)
    assert get_physical_plan(classified_twice_df).count("MapInArrow") == 2
    assert_matches_sql(
        classified_twice_df, tables, classification_sql.CLASSIFIED_BY_TRAINING_TERMS
    )


def test_posterior_decode_peak_memory_is_below_input_size(monkeypatch):
    monkeypatch.setattr(markov, "CELLS_AT_ONCE", 2**14)
    rng = np.random.default_rng(1)
    chain = markov.MarkovChain(rng.random(12), rng.random((12, 12)), rng.random(12))
    lengths = rng.integers(0, 100, 1000)
    emissions = rng.random((lengths.sum(), 12), np.float32)
    tracemalloc.start()
    best_states = markov.posterior_decode(chain, emissions, lengths)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        best_states
        == markov.compute_posteriors(chain, emissions, lengths).argmax(axis=1)
    ).all()
    assert peak_bytes < emissions.nbytes


def test_scoring_a_generation_uses_one_python_worker(spark, tables, monkeypatch):
    def snapshot_spy(df):
        worker_counts.append(get_physical_plan(df).count("MapInArrow"))
        return original_snapshot(df)

    worker_counts = []
    original_snapshot = evaluation.snapshot
    monkeypatch.setattr(evaluation, "snapshot", snapshot_spy)
    add_rows(tables, post_themes=[(1, at(0), "pets")])
    evaluation.score_models_on_themes(spark, tables)
    assert max(worker_counts) == 1


def test_key_phrase_ranking_bounds_pages_per_task(spark, own_dir, small_portions):
    add_long_pages(own_dir)
    assert (
        max_count_per_task(keywords.page_key_phrases(spark, own_dir), "page_id") <= 15
    )
