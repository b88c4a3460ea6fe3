"""Part-of-speech (POS) tagging from count-based suffix and context features.

Suffix statistics come from the lexicon. Context statistics come from the corpus words found in
the lexicon. The context features are the tags of the previous word, the next word, and the word
with "s" appended, a form that nouns and verbs have but adjectives do not.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.tokens import strip_last_letter
from topicloom.operators.keywords import (
    KeywordExtractor,
    text_order_window,
    extract_candidate_words,
)
from topicloom.operators.layout import join_lookup
from topicloom.workspace import SizedDataFrame, run_concurrently, snapshot

MAX_SUFFIX_LENGTH = 6
# Pseudo-count for smoothing a suffix's estimate toward that of the next shorter suffix.
SUFFIX_BACKOFF_WEIGHT = 3.0
# Names of the context feature columns.
CONTEXT_FEATURES = ("before", "after", "with_s")
# Pseudo-count for smoothing a tag's feature distribution toward the distribution over all tags.
CLASS_PRIOR_WEIGHT = 20.0
# Prior probability that a word's lexicon tag is correct, before considering its context.
LEXICON_CONFIDENCE = 0.85
# Sentinel tags for an out-of-lexicon word and for a text boundary.
UNKNOWN, EDGE = "?", "|"
# Fallback tag when the lexicon has no tagged words to train on.
DEFAULT_TAG = "NN"


def labelled_words(lexicon: DataFrame) -> DataFrame:
    """Return ``(word, pos_tag)`` for the tagged lexicon words, excluding stop words."""
    return lexicon.filter(~F.col("is_stop")).select("word", "pos_tag").dropna()


def _explode_suffixes(word: Column) -> Column:
    suffix_lengths = F.sequence(
        F.lit(0), F.least(F.length(word), F.lit(MAX_SUFFIX_LENGTH))
    )
    return F.explode(F.transform(suffix_lengths, lambda n: F.right(word, n))).alias(
        "ending"
    )


def with_suffix_probabilities(words: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``odds``, a map from each POS tag to its probability given the word's suffixes.

    ``words`` has columns ``(word, pos_tag)``. A word with a non-null tag must be in ``labelled``.
    Its own label is subtracted from the counts, which gives a leave-one-out estimate.
    """
    by_suffix_tag = labelled.select(
        _explode_suffixes(F.col("word")), "pos_tag"
    ).groupBy("ending", "pos_tag")
    tag_counts = F.map_from_entries(F.collect_list(F.struct("pos_tag", "count")))
    by_suffix = by_suffix_tag.count().groupBy("ending")
    counts = snapshot(
        by_suffix.agg(F.sum("count").alias("total"), tag_counts.alias("classes"))
    )

    suffixes = words.select("word", "pos_tag", _explode_suffixes(F.col("word")))
    suffix_stats = F.struct(F.length("ending").alias("size"), "total", "classes")
    matches = F.collect_list(F.when(F.col("total").isNotNull(), suffix_stats)).alias(
        "seen"
    )
    word_stats = (
        join_lookup(suffixes, counts, ["ending"], "left")
        .groupBy("word", "pos_tag")
        .agg(matches)
    )

    own_tag = F.col("pos_tag")

    def update_probs(acc: Column, suffix: Column) -> Column:
        adjusted_total = suffix["total"] - own_tag.isNotNull().cast("int")

        def smooth(tag: Column, backoff_prob: Column, count: Column) -> Column:
            adjusted_count = F.coalesce(count, F.lit(0)) - tag.eqNullSafe(own_tag).cast(
                "int"
            )
            prior = SUFFIX_BACKOFF_WEIGHT * F.coalesce(backoff_prob, F.lit(0.0))
            return (adjusted_count + prior) / (adjusted_total + SUFFIX_BACKOFF_WEIGHT)

        return F.map_zip_with(acc, suffix["classes"], smooth)

    shortest_first = F.array_sort(
        "seen", lambda left, right: left["size"] - right["size"]
    )
    tag_probs = F.aggregate(
        shortest_first, F.create_map().cast("map<string, double>"), update_probs
    )
    return word_stats.select("word", "pos_tag", tag_probs.alias("odds"))


def _compute_lifts(sightings: DataFrame, clue: str) -> SizedDataFrame:
    """Compute each tag's smoothed lift (observed / expected) per value of the feature ``clue``."""
    counts = sightings.groupBy(clue, "pos_tag").agg(F.sum("count").alias("count"))

    def total(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*partition_cols))

    expected = total("pos_tag") * (total(clue) / total())
    prior = CLASS_PRIOR_WEIGHT * total(clue) / total()
    lifts = counts.withColumns(
        {"lift": (F.col("count") + prior) / (expected + prior), "seen": total(clue)}
    )
    lift_by_tag = F.map_from_entries(F.collect_list(F.struct("pos_tag", "lift")))
    default_lift = CLASS_PRIOR_WEIGHT / (F.max("seen") + CLASS_PRIOR_WEIGHT)
    effect = F.struct(lift_by_tag.alias("lifts"), default_lift.alias("otherwise"))
    return snapshot(lifts.groupBy(clue).agg(effect.alias(f"{clue}_effect")))


def _words_with_features(
    texts: DataFrame, key: str, extractor: KeywordExtractor
) -> DataFrame:
    """Return ``(key, word_no, word, pos_tag)`` and the context features, excluding stop words."""
    stop_words = extractor.stop_words
    tags = extractor.tags
    stop_flags = stop_words.narrowed(
        stop_words.frame.withColumn("is_stop", F.lit(True))
    )
    flagged = join_lookup(
        extract_candidate_words(texts, key), stop_flags, ["word"], "left"
    )
    tagged = join_lookup(
        flagged.withColumn("word", F.lower("word")), tags, ["word"], "left"
    )

    window = text_order_window(key)
    tag = F.coalesce("pos_tag", F.lit(UNKNOWN))
    with_context = tagged.withColumns(
        {
            "before": F.lag(tag, 1, EDGE).over(window),
            "after": F.lead(tag, 1, EDGE).over(window),
        }
    )
    words = with_context.filter(F.col("is_stop").isNull()).withColumn(
        "word_no", F.row_number().over(window)
    )

    s_forms = tags.frame.filter(F.col("word").endswith("s")).select(
        strip_last_letter(F.col("word")).alias("word"), F.col("pos_tag").alias("with_s")
    )
    features = join_lookup(words, tags.narrowed(s_forms), ["word"], "left").fillna(
        {"with_s": UNKNOWN}
    )
    return features.select(key, "word_no", "word", "pos_tag", *CONTEXT_FEATURES)


def _most_likely_class() -> Column:
    """Return the highest-scoring tag after multiplying each prior by the feature lifts."""
    lexicon_tag = F.col("pos_tag")

    def score_tag(tag: Column, score: Column) -> Column:
        for effect in (F.col(f"{feature}_effect") for feature in CONTEXT_FEATURES):
            lift = F.try_element_at(effect["lifts"], tag)
            score *= F.coalesce(lift, effect["otherwise"], F.lit(1.0))
        return F.struct(score.alias("score"), tag.alias("tag"))

    suffix_scores = F.transform(
        F.map_entries("odds"),
        lambda kv: score_tag(kv["key"], (1 - LEXICON_CONFIDENCE) * kv["value"]),
    )
    lexicon_score = F.when(
        lexicon_tag.isNotNull(), score_tag(lexicon_tag, F.lit(LEXICON_CONFIDENCE))
    )
    best = F.greatest(F.array_max(suffix_scores), lexicon_score)
    return F.coalesce(best["tag"], F.lit(DEFAULT_TAG))


def tag_in_context(
    texts: DataFrame, key: str, extractor: KeywordExtractor
) -> DataFrame:
    """Return ``(key, word_no, word, pos_tag, guessed)`` for every word except stop words.

    Tags are predicted with naive Bayes from suffix and context features. The lexicon tag is a
    strong prior that clear context can override. Stop words still count as neighbouring words.
    """
    words = snapshot(_words_with_features(texts, key, extractor)).frame
    # One row per tag combination, so windows over these counts stay small at any corpus size.
    feature_counts = snapshot(
        words.dropna(subset="pos_tag").groupBy("pos_tag", *CONTEXT_FEATURES).count()
    ).frame
    labelled = extractor.lexicon.narrowed(labelled_words(extractor.lexicon.frame))
    vocabulary = join_lookup(
        words.select("word").distinct(), labelled, ["word"], "left"
    )
    suffix_probs = with_suffix_probabilities(vocabulary, labelled.frame)
    suffix_lookup, *lift_lookups = run_concurrently(
        texts.sparkSession,
        lambda: snapshot(suffix_probs.select("word", "odds")),
        *(
            partial(_compute_lifts, feature_counts, feature)
            for feature in CONTEXT_FEATURES
        ),
    )
    for join_key, lookup in zip(
        ("word", *CONTEXT_FEATURES), (suffix_lookup, *lift_lookups)
    ):
        words = join_lookup(words, lookup, [join_key], "left")

    is_guessed = (~F.col("pos_tag").eqNullSafe(F.col("chosen"))).alias("guessed")
    tagged = words.withColumn("chosen", _most_likely_class())
    return tagged.select(
        key, "word_no", "word", F.col("chosen").alias("pos_tag"), is_guessed
    )
