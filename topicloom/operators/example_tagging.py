"""Contextual part-of-speech (POS) tagging, trained on hand-labelled sentences.

The training data provides per-word tag counts, tag transitions, and the observed tag distribution
for each lexicon tag, such as how often nouns are used as verbs. A hidden Markov model then assigns
each word its most probable tag given the whole text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.operators.keywords import KeywordExtractor, extract_candidate_words
from topicloom.operators.layout import join_lookup
from topicloom.operators.markov import MarkovChain, posterior_decode
from topicloom.operators.tagging import (
    DEFAULT_TAG,
    with_suffix_probabilities,
    labelled_words,
)
from topicloom.workspace import SizedDataFrame, measure_size, snapshot

MAX_CLASSES = 256
# A word's lexicon tag counts as this many observations; its suffix probabilities count as one.
LEXICON_PSEUDOCOUNT = 2.0
# Additive smoothing, so that any word can take any tag.
MIN_PSEUDOCOUNT = 1e-4


class SupervisedTagger:
    """POS tagger trained on ``tokens`` arrays of ``(word, tag)``. Skips null words and tags."""

    def __init__(self, sentences: DataFrame, lexicon: DataFrame):
        self.lexicon = lexicon
        tokens = sentences.select(
            "tokens", F.posexplode("tokens").alias("at", "token")
        ).select(
            F.lower("token.word").alias("word"),
            F.col("token.tag").alias("pos_tag"),
            F.get("tokens", F.col("at") + 1)["tag"].alias("next_tag"),
            (F.col("at") == 0).alias("is_first"),
            (F.col("at") == F.size("tokens") - 1).alias("is_last"),
        )
        self.sightings = snapshot(
            tokens.dropna(subset="pos_tag").groupBy(tokens.columns).count()
        )
        tags = (
            self.sightings.frame.select("pos_tag")
            .union(lexicon.select("pos_tag"))
            .dropna()
        )
        distinct_tags = tags.distinct().head(MAX_CLASSES + 1)
        if len(distinct_tags) > MAX_CLASSES:
            raise ValueError(
                f"the sentences and the lexicon have more than {MAX_CLASSES} tags"
            )
        self.classes = sorted(tag for (tag,) in distinct_tags) or [DEFAULT_TAG]
        self.chain = self._learn_chain()

    def tag(self, words: DataFrame, key: str) -> DataFrame:
        """Add ``pos_tag`` to materialized rows of ``key``, ``position`` and a lowercase ``word``.

        Words that share a key are decoded as one sequence, so a key should identify a single text.
        """
        chain, classes = self.chain, self.classes

        @F.arrow_udf("array<string>")
        def decode(sequences: pa.Array) -> pa.Array:
            lengths = sequences.value_lengths().to_numpy()
            emissions = (
                sequences.flatten().flatten().to_numpy().reshape(-1, len(classes))
            )
            tag_ids = posterior_decode(chain, emissions, lengths)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            return pa.ListArray.from_arrays(offsets, pa.array(classes).take(tag_ids))

        weighted = join_lookup(
            words.repartition(key), self._evidence(words), ["word"], "left"
        )
        uniform_weights = F.array_repeat(F.lit(1.0).cast("float"), len(classes))
        emissions = F.coalesce("evidence", uniform_weights).alias("evidence")
        entry = F.struct("position", F.struct(*words.columns).alias("given"), emissions)
        sequences = weighted.groupBy(key).agg(
            F.sort_array(F.collect_list(entry)).alias("text")
        )
        decoded = sequences.select(
            "text.given", decode("text.evidence").alias("pos_tag")
        )
        return decoded.select(F.inline(F.arrays_zip("given", "pos_tag"))).select(
            "given.*", "pos_tag"
        )

    def score(self, sentences: DataFrame) -> DataFrame:
        """Evaluate the tagger on labelled sentences with a ``sentence_id``; return per-tag metrics.

        ``n_words`` counts the words labelled with the tag. Of those, the lexicon baseline gets
        ``n_lexicon_right`` correct and the tagger ``n_right``. ``n_predicted`` counts predictions
        of the tag. Unlabelled words serve only as context. ``precision`` and ``recall`` are null
        when their denominator is 0.
        """
        tokens = sentences.select(
            "sentence_id", F.posexplode("tokens").alias("position", "token")
        )
        words = tokens.selectExpr(
            "sentence_id", "position", "lower(token.word) word", "token.tag"
        )
        tagged = self.tag(words, "sentence_id").dropna(subset="tag")
        baseline = measure_size(self.lexicon.selectExpr("word", "pos_tag AS listed"))
        grouped = join_lookup(tagged, baseline, ["word"], "left").groupBy(
            "tag", "pos_tag", "listed"
        )
        class_col = F.explode(F.array_distinct(F.array("tag", "pos_tag"))).alias(
            "class"
        )

        def count_class_matches(*columns: str) -> Column:
            all_match = reduce(
                and_, (F.col(name) == F.col("class") for name in columns)
            )
            return F.sum(F.when(all_match, F.col("count")).otherwise(0))

        counts = grouped.count().select("*", class_col).groupBy("class")
        counts = counts.agg(
            count_class_matches("tag").alias("n_words"),
            count_class_matches("tag", "listed").alias("n_lexicon_right"),
            count_class_matches("tag", "pos_tag").alias("n_right"),
            count_class_matches("pos_tag").alias("n_predicted"),
        )
        denominators = {"precision": "n_predicted", "recall": "n_words"}
        return counts.withColumnRenamed("class", "pos_tag").withColumns(
            {
                metric: F.try_divide("n_right", total)
                for metric, total in denominators.items()
            }
        )

    def _evidence(self, words: DataFrame) -> SizedDataFrame:
        """Compute each distinct word's context-independent emission weights, one per tag."""
        vocabulary = words.select(
            "word", F.lit(None).cast("string").alias("pos_tag")
        ).distinct()
        suffix_probs = with_suffix_probabilities(
            vocabulary, labelled_words(self.lexicon)
        )
        lexicon_counts = self.lexicon.select(
            "word", "pos_tag", F.lit(LEXICON_PSEUDOCOUNT)
        )
        priors = lexicon_counts.union(
            suffix_probs.select("word", F.explode("odds"))
        ).toDF("word", "listed", "n")
        expected = priors.join(F.broadcast(self._uses()), "listed")
        counts = expected.selectExpr("word", "pos_tag", "n * share AS weight")
        counts = counts.union(self.sightings.frame.select("word", "pos_tag", "count"))
        weights = (
            counts.dropna()
            .groupBy("word", "pos_tag")
            .agg(F.sum("weight").alias("weight"))
        )
        weight_by_tag = F.map_from_entries(
            F.collect_list(F.struct("pos_tag", "weight"))
        )
        emissions = F.transform(
            F.lit(self.classes),
            lambda tag: F.coalesce(F.try_element_at("weights", tag), F.lit(0.0))
            + MIN_PSEUDOCOUNT,
        )
        by_word = weights.groupBy("word").agg(weight_by_tag.alias("weights"))
        return snapshot(
            by_word.select("word", emissions.cast("array<float>").alias("evidence"))
        )

    def _uses(self) -> DataFrame:
        """Estimate the probability (``share``) of each observed tag per lexicon tag (``listed``).

        Each lexicon tag gets one extra observation of itself as smoothing. The result has at most
        ``MAX_CLASSES`` squared rows.
        """
        lexicon_tags = self.lexicon.selectExpr("word", "pos_tag AS listed").dropna()
        tag_pairs = lexicon_tags.join(self.sightings.frame, "word").select(
            "listed", "pos_tag", "count"
        )
        tag_pairs = tag_pairs.union(
            lexicon_tags.select("listed")
            .distinct()
            .select("listed", "listed", F.lit(1))
        )
        counts = tag_pairs.groupBy("listed", "pos_tag").agg(
            F.sum("count").alias("count")
        )
        probability = F.col("count") / F.sum("count").over(Window.partitionBy("listed"))
        return counts.select("listed", "pos_tag", probability.alias("share"))

    def _learn_chain(self) -> MarkovChain:
        """Estimate start, transition and end weights as smoothed lift (observed over expected)."""
        boundary = len(self.classes)
        tag_index = {tag: i for i, tag in enumerate(self.classes)}
        counts = np.zeros((boundary + 1, boundary + 1))
        transitions = self.sightings.frame.groupBy(
            "pos_tag", "next_tag", "is_first", "is_last"
        )
        for tag, next_tag, is_first, is_last, count in transitions.sum(
            "count"
        ).collect():
            if is_first:
                counts[boundary, tag_index[tag]] += count
            if is_last or next_tag is not None:
                counts[
                    tag_index[tag], boundary if is_last else tag_index[next_tag]
                ] += count
        expected_counts = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / max(
            counts.sum(), 1
        )
        lifts = (counts + 1) / (expected_counts + 1)
        return MarkovChain(
            lifts[boundary, :boundary],
            lifts[:boundary, :boundary],
            lifts[:boundary, boundary],
        )


class ContextualKeywordExtractor(KeywordExtractor):
    """Extracts keywords using each word's POS tag in context.

    The same word can be singularized as a plural noun in one position and left unchanged as a verb
    in another. Out-of-vocabulary words are tagged too.
    """

    def __init__(self, lexicon: DataFrame, sentences: DataFrame):
        super().__init__(lexicon)
        self.tagger = SupervisedTagger(sentences, lexicon)

    def tagged_words(self, texts: DataFrame, key: str) -> DataFrame:
        """Return ``words`` with a contextual ``pos_tag``. Stop words serve only as context."""
        stop_flags = self.stop_words.select("word", F.lit(True).alias("is_stop"))
        flagged = join_lookup(
            extract_candidate_words(texts, key), stop_flags, ["word"], "left"
        )
        tagged = self.tagger.tag(
            snapshot(flagged.withColumn("word", F.lower("word"))).frame, key
        )
        return tagged.filter(F.col("is_stop").isNull()).drop("is_stop")
