"""Extract keywords, key phrases and search topics from texts.

Inputs have a ``text`` column and a unique ``key`` column. Every aggregation and window here is
scoped to a single text, so inputs already partitioned by key aren't shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topicloom.functions.scores import pointwise_mutual_information
from topicloom.functions.tokens import keyword_candidates, strip_last_letter
from topicloom.operators.layout import join_lookup
from topicloom.operators.ranking import top_per_group
from topicloom.workspace import measure_size

KEYWORDS_PER_TEXT = 10
MIN_PHRASE_OCCURRENCES = 3


def normalize_keyword(word: Column, pos_tag: Column) -> Column:
    """Map determiners and conjunctions to null, singularize plural nouns, and keep other words."""
    return (
        F.when(pos_tag.endswith("DT") | pos_tag.endswith("CC"), None)
        .when((pos_tag == "NNS") & word.endswith("s"), strip_last_letter(word))
        .otherwise(word)
    )


def extract_candidate_words(texts: DataFrame, key: str) -> DataFrame:
    """Return ``(key, position, word)`` for each keyword candidate, preserving case."""
    words = keyword_candidates(F.col("text"))
    return texts.select(key, F.posexplode(words).alias("position", "word"))


def text_order_window(key: str) -> WindowSpec:
    """Return a window over the words of one text, ordered by position."""
    return Window.partitionBy(key).orderBy("position")


class KeywordExtractor:
    """Extracts keywords with a lexicon of ``(word, pos_tag, is_stop)``."""

    def __init__(self, lexicon: DataFrame):
        self.lexicon = measure_size(lexicon)
        self.stop_words = self.lexicon.narrowed(
            lexicon.filter("is_stop").select("word")
        )
        self.tags = self.lexicon.narrowed(lexicon.select("word", "pos_tag"))

    def words(self, texts: DataFrame, key: str) -> DataFrame:
        """Return ``(key, position, word)``, lowercased after case-sensitive stop word removal."""
        filtered = join_lookup(
            extract_candidate_words(texts, key), self.stop_words, ["word"], "anti"
        )
        return filtered.select(key, "position", F.lower("word").alias("word"))

    def tagged_words(self, texts: DataFrame, key: str) -> DataFrame:
        """Return ``words`` with each word's ``pos_tag`` from the lexicon, or null if none."""
        return join_lookup(self.words(texts, key), self.tags, ["word"], "left")

    def keywords(self, texts: DataFrame, key: str) -> DataFrame:
        """Return ``(key, position, keyword)`` for content words, with plural nouns singularized."""
        tagged = self.tagged_words(texts, key)
        keyword = normalize_keyword(F.col("word"), F.col("pos_tag"))
        return tagged.select(key, "position", keyword.alias("keyword")).dropna(
            subset="keyword"
        )

    def top_keywords(
        self, texts: DataFrame, key: str, count: int = KEYWORDS_PER_TEXT
    ) -> DataFrame:
        """Return each text's most frequent keywords, with ties in reverse alphabetical order."""
        by_keyword = self.keywords(texts, key).groupBy(key, "keyword")
        keyword_counts = by_keyword.agg(F.count("*").alias("occurrences"))
        order = [F.desc("occurrences"), F.desc("keyword")]
        ranked = top_per_group(keyword_counts, key, order, count, "keyword_rank")
        return ranked.select(key, "keyword_rank", "keyword", "occurrences")

    def top_phrases(
        self, texts: DataFrame, key: str, count: int = KEYWORDS_PER_TEXT
    ) -> DataFrame:
        """Return each text's top recurring keyword bigrams by pointwise mutual information."""
        with_counts = self.keywords(texts, key).withColumn(
            "n_first", F.count("*").over(Window.partitionBy(key, "keyword"))
        )
        window = text_order_window(key)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        bigrams = with_counts.select(
            key,
            F.concat("keyword", F.lit(" "), F.lead("keyword").over(window)).alias(
                "phrase"
            ),
            "n_first",
            F.lead("n_first").over(window).alias("n_second"),
            F.count("*").over(full_window).alias("n_words"),
        ).dropna(subset="phrase")
        count_cols = map(F.col, ["occurrences", "n_first", "n_second", "n_words"])
        scored = (
            bigrams.groupBy(*bigrams.columns)
            .agg(F.count("*").alias("occurrences"))
            .filter(F.col("occurrences") >= MIN_PHRASE_OCCURRENCES)
            .withColumn("pmi", pointwise_mutual_information(*count_cols))
        )
        ranked = top_per_group(
            scored, key, [F.desc("pmi"), F.asc("phrase")], count, "phrase_rank"
        )
        return ranked.select(key, "phrase_rank", "phrase", "occurrences", "pmi")

    def topics(self, texts: DataFrame, key: str) -> DataFrame:
        """Return ``(key, kind, topic_no, topic)`` for each text's top keywords and all bigrams."""
        keywords = self.top_keywords(texts, key).select(
            key, F.lit("word"), "keyword_rank", "keyword"
        )
        window = text_order_window(key)
        bigrams = self.words(texts, key).select(
            key,
            F.lit("pair").alias("kind"),
            F.row_number().over(window).alias("topic_no"),
            F.concat("word", F.lit(" "), F.lead("word").over(window)).alias("topic"),
        )
        return bigrams.dropna(subset="topic").union(keywords)
