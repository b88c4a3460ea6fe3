"""Jobs that extract keywords from posts, pages and submitted texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.tokens import strip_last_letter
from topicloom.functions.urls import (
    extract_path,
    query_parameters,
    extract_query_string,
    extract_request_target,
)
from topicloom.operators import tagging
from topicloom.operators.example_tagging import (
    ContextualKeywordExtractor,
    SupervisedTagger,
)
from topicloom.operators.keywords import (
    KeywordExtractor,
    normalize_keyword,
    text_order_window,
)
from topicloom.operators.knowledge import article_texts, submitted_texts
from topicloom.operators.layout import repartition_by_size, join_lookup
from topicloom.plans.vocabulary import read_archived_posts
from topicloom.sources.tables import read_table
from topicloom.workspace import measure_size

# About 20% of hex digests sort before this value.
HOLDOUT_HASH_THRESHOLD = "333"


def keyword_extractor(spark: SparkSession, data_dir: str) -> KeywordExtractor:
    """Build a keyword extractor from the stored lexicon."""
    return KeywordExtractor(read_table(spark, data_dir, "word_lexicon"))


def context_extractor(spark: SparkSession, data_dir: str) -> ContextualKeywordExtractor:
    """Build a contextual keyword extractor from the stored lexicon and hand-tagged sentences."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("word_lexicon", "tagged_sentences")
    )
    return ContextualKeywordExtractor(*tables)


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_texts(read_table(spark, data_dir, "wiki_pages"))


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_texts = measure_size(read_table(spark, data_dir, "posts").select("text"))
    return repartition_by_size(
        read_archived_posts(spark, data_dir), "post_id", raw_texts.size
    )


def keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each post's lowercased tokens in order, excluding short words and stop words."""
    words = keyword_extractor(spark, data_dir).words(
        _read_posts(spark, data_dir), "post_id"
    )
    word_no = F.row_number().over(text_order_window("post_id")).alias("word_no")
    return words.select("post_id", word_no, "word")


def post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each post's ten most frequent keywords."""
    return keyword_extractor(spark, data_dir).top_keywords(
        _read_posts(spark, data_dir), "post_id"
    )


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent keywords of each non-redirect page."""
    return keyword_extractor(spark, data_dir).top_keywords(
        _read_articles(spark, data_dir), "page_id"
    )


def page_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most strongly associated keyword pairs of each non-redirect page."""
    return keyword_extractor(spark, data_dir).top_phrases(
        _read_articles(spark, data_dir), "page_id"
    )


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decoded query parameters of each logged request in order, including duplicates."""
    parameters = F.posexplode(query_parameters(F.col("query_string"))).alias(
        "at", "parameter"
    )
    exploded = read_table(spark, data_dir, "service_requests").select("*", parameters)
    return exploded.select(
        "request_id",
        (F.col("at") + 1).alias("param_no"),
        "endpoint",
        F.col("parameter.name").alias("param_name"),
        F.col("parameter.value").alias("param_value"),
    )


def split_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page's URL into its request path and query string."""
    target = extract_request_target(F.col("url"))
    param_count = F.array_size(query_parameters(extract_query_string(target)))
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        extract_path(target).alias("path"),
        extract_query_string(target).alias("query_string"),
        F.coalesce(param_count, F.when(F.isnotnull("url"), 0)).alias("n_params"),
    )


def request_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract search topics (keywords and word pairs) from each submitted text."""
    texts = submitted_texts(read_table(spark, data_dir, "service_requests"))
    return keyword_extractor(spark, data_dir).topics(texts, "request_id")


def predict_plural_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict plural nouns from suffixes so that out-of-vocabulary words can be singularized.

    Lexicon words are also predicted, each with its own label left out, to measure accuracy.
    """
    extractor = keyword_extractor(spark, data_dir)
    labelled_words = tagging.labelled_words(extractor.lexicon.frame)
    corpus_words = (
        extractor.words(read_archived_posts(spark, data_dir), "post_id")
        .select("word")
        .distinct()
    )
    oov_words = join_lookup(corpus_words, extractor.tags, ["word"], "anti")
    words = labelled_words.unionByName(oov_words, allowMissingColumns=True)
    word = F.col("word")
    plural_probability = F.coalesce(F.try_element_at("odds", F.lit("NNS")), F.lit(0.0))
    is_plural = word.endswith("s") & (plural_probability > 0.5)
    return tagging.with_suffix_probabilities(words, labelled_words).select(
        word,
        F.col("pos_tag").isNotNull().alias("labelled"),
        is_plural.alias("is_plural"),
        F.when(is_plural, strip_last_letter(word)).otherwise(word).alias("singular"),
    )


def tag_words_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each word of each article with its part of speech (POS) and derive its keyword.

    ``guessed`` flags tags that are missing from the lexicon or were overridden by context.
    """
    extractor = keyword_extractor(spark, data_dir)
    tagged = tagging.tag_in_context(
        _read_articles(spark, data_dir), "page_id", extractor
    )
    return tagged.withColumn(
        "keyword", normalize_keyword(F.col("word"), F.col("pos_tag"))
    )


def tag_words_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``tag_words_in_context``, but using a tagger trained on the hand-tagged sentences.

    The sentences capture a word's multiple possible POS tags, whereas the lexicon has only one.
    """
    tagged = context_extractor(spark, data_dir).tagged_words(
        _read_articles(spark, data_dir), "page_id"
    )
    return tagged.select(
        "page_id",
        F.row_number().over(text_order_window("page_id")).alias("word_no"),
        "word",
        "pos_tag",
        normalize_keyword(F.col("word"), F.col("pos_tag")).alias("keyword"),
    )


def page_keywords_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``page_keywords``, but using the POS tags from ``tag_words_supervised``."""
    return context_extractor(spark, data_dir).top_keywords(
        _read_articles(spark, data_dir), "page_id"
    )


def evaluate_tagger_on_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tagger with the lexicon baseline for each POS tag on held-out sentences.

    The 20% holdout is split by a hash of each sentence's words, so duplicates can't leak into
    the training set.
    """
    sentences = read_table(spark, data_dir, "tagged_sentences")
    is_holdout = F.md5(F.array_join("tokens.word", " ")) < HOLDOUT_HASH_THRESHOLD
    tagger = SupervisedTagger(
        sentences.filter(~is_holdout), read_table(spark, data_dir, "word_lexicon")
    )
    return tagger.score(sentences.filter(is_holdout))
