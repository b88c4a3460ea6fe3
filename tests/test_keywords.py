from itertools import product
from urllib.parse import parse_qsl

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_text
from tests.support import (
    add_rows,
    apply_column_function,
    make_post_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    name_of,
    get_physical_plan,
    collect_rows,
    run_sql,
    read_stored_rows,
)
from topicloom.functions.urls import query_parameters
from topicloom.operators.example_tagging import SupervisedTagger
from topicloom.operators.markov import MarkovChain, compute_posteriors
from topicloom.plans import encyclopedia, encyclopedia_sql, keywords, keywords_sql
from topicloom.sources.tables import read_table

LEXICON = [
    ("the", "DT", True),
    ("will", "MD", True),
    ("every", "DT", False),
    ("cats", "NNS", False),
    ("geese", "NNS", False),
    ("runs", "VBZ", False),
    ("odds", None, False),
]


def article_texts(folder):
    articles_sql = f"""SELECT page_id, coalesce(wikitext, '') FROM wiki_pages
                   JOIN ({encyclopedia_sql.RESOLVED_REDIRECTS}) USING (page_id) WHERE hops = 0"""
    pages = collect_rows(run_sql(folder, articles_sql))
    return {page_id: plain_text.clean_wikitext(text) for page_id, text in pages}


@pytest.mark.parametrize(
    "job, sql",
    [
        (keywords.keyword_tokens, keywords_sql.KEYWORD_TOKENS),
        (keywords.post_keywords, keywords_sql.POST_KEYWORDS),
        (keywords.request_parameters, keywords_sql.REQUEST_PARAMETERS),
        (keywords.request_topics, keywords_sql.REQUEST_TOPICS),
    ],
    ids=name_of,
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    "job, plain",
    [
        (keywords.page_keywords, plain_text.KeywordExtractor.top),
        (keywords.page_key_phrases, plain_text.KeywordExtractor.phrases),
    ],
    ids=name_of,
)
def test_page_rankings_match_reference(spark, data_dir, job, plain):
    extractor = plain_text.KeywordExtractor(read_stored_rows(data_dir, "word_lexicon"))
    expected = [
        (page_id, rank, *entry)
        for page_id, text in article_texts(data_dir).items()
        for rank, entry in enumerate(plain(extractor, text), start=1)
    ]
    assert_rows_equal(job(spark, data_dir), expected)


def test_post_keywords_handle_stop_words_pos_tags_and_ties(spark, own_dir):
    text = "the Will will The cats, every cat of geese runs odds well-\nknown"
    add_rows(own_dir, word_lexicon=LEXICON, posts=make_post_rows([text, None, "7 Ж"]))
    tied_words = ["will", "wellknown", "runs", "odds", "geese"]
    expected = [
        (1, 1, "cat", 2),
        *((1, rank, word, 1) for rank, word in enumerate(tied_words, start=2)),
    ]
    assert_rows_equal(keywords.post_keywords(spark, own_dir), expected)


def test_post_keywords_use_single_shuffle(spark, data_dir):
    assert (
        get_physical_plan(keywords.post_keywords(spark, data_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [keywords.page_keywords, keywords.page_key_phrases], ids=name_of
)
def test_page_tokens_are_not_shuffled(spark, data_dir, job):
    plan_after_tokenization = get_physical_plan(job(spark, data_dir)).partition(
        "Generate"
    )[0]
    assert "Exchange" not in plan_after_tokenization


def test_query_parameters_match_parse_qsl(spark):
    queries = ["a=1&a=2&&b&c=&=d", "q=a=b+c%2B&r=5%zz%", "é=%2541", ""]
    queries.append("%41=caf%C3%A9%26&bad=%C3%28%FF")
    for query, pairs in zip(
        queries, apply_column_function(spark, query_parameters, queries)
    ):
        assert [(pair["name"], pair["value"]) for pair in pairs] == parse_qsl(query)


def test_plural_prediction_has_high_precision_and_recall(spark, data_dir):
    lexicon = read_stored_rows(data_dir, "word_lexicon")
    labels = {
        word: tag == "NNS" for word, tag, is_stop in lexicon if tag and not is_stop
    }
    corpus_words = {
        row[2] for row in collect_rows(run_sql(data_dir, keywords_sql.KEYWORD_TOKENS))
    }
    predictions = collect_rows(keywords.predict_plural_nouns(spark, data_dir))
    words = set(labels) | (corpus_words - {word for word, _, _ in lexicon})
    assert_rows_equal(
        [row[:2] for row in predictions], [(word, word in labels) for word in words]
    )
    for word, _, is_plural, singular in predictions:
        assert word == singular + "s" * is_plural

    predicted_plurals = {
        word for word, labelled, is_plural, _ in predictions if labelled and is_plural
    }
    true_positives = sum(labels[word] for word in predicted_plurals)
    assert true_positives >= 0.9 * len(
        predicted_plurals
    ) and true_positives >= 0.9 * sum(labels.values())


def test_plural_prediction_has_no_label_leakage(spark, own_dir):
    lexicon = [(f"{prefix}ness", "NN", False) for prefix in "abcd"] + [
        ("zebras", "NNS", False)
    ]
    add_rows(own_dir, word_lexicon=lexicon, posts=make_post_rows(["cobras"]))
    plurals_df = keywords.predict_plural_nouns(spark, own_dir).where("is_plural")
    assert_rows_equal(plurals_df, [("cobras", False, True, "cobra")])


@pytest.mark.parametrize("limit", [10**9, 0], ids=["broadcast", "shuffled"])
def test_unknown_word_is_tagged_from_context(spark, own_dir, limit_broadcasts, limit):
    limit_broadcasts(limit)
    lexicon = [*LEXICON[:2], ("jump", "VB", False), ("tree", "NN", False)]
    text = "the tree will jump " * 20 + "the zorf will zorf the"
    pages = [(1, "A", at(0), text), (2, "B", at(0), None)]
    add_rows(own_dir, word_lexicon=lexicon, wiki_pages=pages)
    predicted_df = keywords.tag_words_in_context(spark, own_dir).where("guessed")
    assert_rows_equal(
        predicted_df.select("word_no", "pos_tag"), [(41, "NN"), (42, "VB")]
    )


def test_strong_context_overrides_lexicon_and_spelling(spark, own_dir):
    verbs = [(word, "VB", False) for word in ("jump", "bump", "pump")]
    lexicon = [*LEXICON[:2], *verbs, ("tree", "NN", False), ("lake", "NN", False)]
    text = "the tree will jump " * 300 + "the pump will pump the"
    add_rows(own_dir, word_lexicon=lexicon, wiki_pages=[(1, "A", at(0), text)])
    tagged_df = keywords.tag_words_in_context(spark, own_dir).where("word = 'pump'")
    expected = [(601, "NN", True), (602, "VB", False)]
    assert_rows_equal(tagged_df.select("word_no", "pos_tag", "guessed"), expected)


def test_tagging_accuracy_on_held_out_words(spark, data_dir, own_dir):
    lexicon = sorted(read_stored_rows(data_dir, "word_lexicon"))
    held_out_tags = {
        word: tag for word, tag, is_stop in lexicon[::5] if tag and not is_stop
    }
    add_rows(
        own_dir,
        word_lexicon=[row for row in lexicon if row[0] not in held_out_tags],
        wiki_pages=read_stored_rows(data_dir, "wiki_pages"),
    )
    tagged_rows = collect_rows(
        keywords.tag_words_in_context(spark, own_dir).select("word", "pos_tag")
    )
    is_correct = [
        tag == held_out_tags[word] for word, tag in tagged_rows if word in held_out_tags
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.8 * len(is_correct)


def test_context_improves_accuracy_on_held_out_sentences(spark, data_dir):
    sentences_df = read_table(spark, data_dir, "tagged_sentences")
    is_held_out = F.hash("tokens.word") % 5 == 0
    tagger = SupervisedTagger(
        sentences_df.where(~is_held_out), read_table(spark, data_dir, "word_lexicon")
    )
    tokens_df = sentences_df.where(is_held_out).select(
        "sentence_id", F.posexplode("tokens")
    )
    words_df = tokens_df.selectExpr(
        "sentence_id", "pos position", "lower(col.word) word", "col.tag"
    )

    def compute_accuracy(key):
        tagged_df = tagger.tag(words_df.withColumn("key", key), "key")
        return tagged_df.agg(
            F.avg((F.col("pos_tag") == F.col("tag")).cast("int"))
        ).first()[0]

    context_accuracy = compute_accuracy(F.col("sentence_id"))
    baseline_accuracy = compute_accuracy(F.struct("sentence_id", "position"))
    assert context_accuracy > max(baseline_accuracy + 0.03, 0.94)


def test_supervised_tagger_disambiguates_word_with_two_tags(spark, own_dir):
    noun = [("The", "DT"), ("cats", "NNS")]
    verb = [("will", "MD"), ("cats", "VB"), (None, None)]
    add_rows(
        own_dir,
        word_lexicon=LEXICON,
        tagged_sentences=list(enumerate([noun, verb] * 20 + [None, []])),
        wiki_pages=[(1, "A", at(0), "the cats will cats"), (2, "B", at(0), None)],
    )
    expected = [(1, 1, "cats", "NNS", "cat"), (1, 2, "cats", "VB", "cats")]
    assert_rows_equal(keywords.tag_words_supervised(spark, own_dir), expected)
    ranked_df = keywords.page_keywords_in_context(spark, own_dir)
    assert_rows_equal(ranked_df, [(1, 1, "cats", 1), (1, 2, "cat", 1)])
    posts_df = encyclopedia.generate_page_posts(spark, own_dir, in_context=True)
    assert_rows_equal(posts_df.select("post_text"), [("A cats cat",), ("B",)])


def test_tagger_metrics_are_consistent_and_beat_lexicon_baseline(spark, data_dir):
    metrics_df = keywords.evaluate_tagger_on_sentences(spark, data_dir).cache()
    baseline_df = metrics_df.where("n_words > 0").select(
        "pos_tag", "n_words", "n_lexicon_right"
    )
    assert_matches_sql(baseline_df, data_dir, keywords_sql.HELD_OUT_LEXICON_HITS)
    totals = metrics_df.toPandas().sum(numeric_only=True)
    assert totals["n_predicted"] == totals["n_words"]
    assert totals["n_right"] > max(
        0.93 * totals["n_words"], 1.1 * totals["n_lexicon_right"]
    )
    for _, n_words, _, n_correct, n_predicted, *precision_recall in collect_rows(
        metrics_df
    ):
        assert precision_recall == [
            n_correct / n if n else None for n in (n_predicted, n_words)
        ]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6, 2])
    chain = MarkovChain(rng.random(3), rng.random((3, 3)), rng.random(3))
    emissions = rng.random((lengths.sum(), 3))
    expected = np.zeros((lengths.sum(), 3))
    for positions in filter(
        len, np.split(np.arange(lengths.sum()), np.cumsum(lengths))
    ):
        for path in map(np.array, product(range(3), repeat=len(positions))):
            path_weight = chain.start[path[0]] * chain.step[path[:-1], path[1:]].prod()
            expected[positions, path] += (
                path_weight * chain.end[path[-1]] * emissions[positions, path].prod()
            )
    expected /= expected.sum(axis=1, keepdims=True)
    assert compute_posteriors(chain, emissions, lengths) == pytest.approx(expected)
    assert np.isfinite(
        compute_posteriors(chain, np.full((20_000, 3), 1e-9), np.array([20_000]))
    ).all()


def test_long_range_context_selects_rarest_of_six_tags(spark, own_dir):
    def make_sentence(label):
        return [
            (f"cue{label}", f"C{label}"),
            *[("mid", f"M{label}")] * 3,
            ("word", f"W{label}"),
        ]

    labels = [label for i, label in enumerate("abcdef") for _ in range(60 - 5 * i)]
    add_rows(
        own_dir,
        word_lexicon=[],
        tagged_sentences=list(enumerate(map(make_sentence, labels))),
        wiki_pages=[(1, "A", at(0), "cuef mid mid mid word")],
    )
    tagged_df = keywords.tag_words_supervised(spark, own_dir)
    assert_rows_equal(tagged_df.select("word", "pos_tag"), make_sentence("f"))
