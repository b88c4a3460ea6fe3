"""Match submitted texts to encyclopedia titles, and generate fact posts for those titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.arrays import let
from topicloom.functions.titles import negative_id, redirect_target
from topicloom.functions.tokens import ascii_lower
from topicloom.functions.urls import get_first_parameter
from topicloom.functions.wiki_markup import clean_wikitext
from topicloom.operators import redirects
from topicloom.operators.keywords import KEYWORDS_PER_TEXT, KeywordExtractor
from topicloom.operators.layout import (
    repartition_by_size,
    join_lookup,
    filter_by_keys,
    spread,
)
from topicloom.operators.posts import require_distinct_ids
from topicloom.operators.ranking import top_per_group
from topicloom.workspace import SizedDataFrame, measure_size, snapshot

TITLES_PER_TOPIC = 10


def submitted_texts(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, text)`` per submission: the POST body or GET ``topic`` parameter."""
    method = F.col("http_method")
    text = F.when(method == "POST", F.col("payload")).when(
        method == "GET", get_first_parameter(F.col("query_string"), "topic")
    )
    submissions = requests.filter(F.col("endpoint") == "/addtopic")
    return submissions.select("request_id", text.alias("text")).repartition(
        "request_id"
    )


def titles_by_topic(pages: DataFrame, count: int = TITLES_PER_TOPIC) -> DataFrame:
    """Return ``(topic, title_rank, title, page_id)`` for the first titles starting with each topic.

    A topic is one or two words of ASCII letters, so it can only match a prefix of a title's first
    two words. Exploding those prefixes turns the prefix search into an equi-join.
    """
    leading_words = F.regexp_extract(
        ascii_lower(F.col("title")), "^[a-z]*(?: [a-z]+)?", 0
    )
    prefixes = let(
        leading_words,
        lambda words: F.transform(
            F.sequence(F.lit(0), F.length(words)), lambda length: F.left(words, length)
        ),
    )
    prefix_index = pages.select(F.explode(prefixes).alias("topic"), "title", "page_id")
    ranked = top_per_group(prefix_index, "topic", [F.asc("title")], count, "title_rank")
    return ranked.select("topic", "title_rank", "title", "page_id")


def extract_plain_texts(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, text)`` with the markup removed.

    The result is partitioned by page, so counting and ranking words needs no further shuffle.
    """
    cleaned = pages.select("page_id", clean_wikitext(F.col("wikitext")).alias("text"))
    return cleaned.repartition("page_id")


def article_texts(pages: DataFrame) -> DataFrame:
    """Return the plain text of non-redirect pages, using ``repartition_by_size`` on ``page_id``."""
    articles = pages.filter(redirect_target(F.col("wikitext")).isNull())
    size_bytes = measure_size(pages.select("wikitext")).size
    return repartition_by_size(
        extract_plain_texts(spread(articles, "page_id")), "page_id", size_bytes
    )


def summarize_pages(
    texts: DataFrame, extractor: KeywordExtractor, summary: str
) -> DataFrame:
    """Return ``page_id`` and an array of summary terms in the column named by ``summary``.

    ``keywords`` and ``phrases`` list those terms in rank order. ``both`` lists the phrases, then
    any keywords they don't contain, up to ten entries in total. Pages with no terms are omitted.
    """
    if summary == "both":
        keywords = summarize_pages(texts, extractor, "keywords")
        phrases = summarize_pages(texts, extractor, "phrases")
        phrase_list = F.coalesce("phrases", F.array())
        extra_keywords = F.array_except(
            "keywords", F.split(F.array_join(phrase_list, " "), " ")
        )
        combined = F.slice(
            F.concat(phrase_list, extra_keywords), 1, KEYWORDS_PER_TEXT
        ).alias("both")
        return keywords.join(phrases, "page_id", "left").select("page_id", combined)
    if summary == "phrases":
        ranked = extractor.top_phrases(texts, "page_id")
        entry = F.struct("phrase_rank", F.col("phrase").alias("words"))
    elif summary == "keywords":
        ranked = extractor.top_keywords(texts, "page_id")
        entry = F.struct("keyword_rank", F.col("keyword").alias("words"))
    else:
        raise ValueError(
            f"a summary is made of keywords, phrases or both, not of {summary}"
        )
    sorted_terms = F.sort_array(F.collect_list(entry))["words"]
    return ranked.groupBy("page_id").agg(sorted_terms.alias(summary))


def compose_posts(
    titles: DataFrame, texts: DataFrame, extractor: KeywordExtractor, summary: str
) -> DataFrame:
    """Return ``(title, post_id, post_text)``, where the text is the title plus its page summary."""
    summaries = snapshot(summarize_pages(texts, extractor, summary))
    return join_lookup(titles, summaries, ["page_id"], "left").select(
        "title",
        negative_id(F.col("title")).alias("post_id"),
        F.concat_ws(" ", "title", summary).alias("post_text"),
    )


class PostGenerator:
    """Summarizes a table of pages as short posts. Redirects are resolved once, on construction."""

    def __init__(
        self, pages: DataFrame, extractor: KeywordExtractor, summary: str = "keywords"
    ):
        self.pages = pages
        self.extractor = extractor
        self.summary = summary
        resolved = redirects.resolve_redirect_chains(pages).filter(
            F.col("status") == "resolved"
        )
        self._final_pages = resolved.select(
            "title", F.col("final_page_id").alias("page_id")
        )

    def for_all_titles(self) -> DataFrame:
        """Return ``(title, post_id, post_text)`` for every title that resolves to a page."""
        require_distinct_ids(self._final_pages)
        texts = article_texts(self.pages)
        return compose_posts(self._final_pages, texts, self.extractor, self.summary)

    def for_titles(self, titles: SizedDataFrame) -> DataFrame:
        """Return posts for the given titles, cleaning only the pages they resolve to."""
        matched_titles = snapshot(
            filter_by_keys(self._final_pages, titles.select("title"))
        )
        pages = filter_by_keys(
            spread(self.pages, "page_id"), matched_titles.select("page_id")
        )
        return compose_posts(
            matched_titles.frame,
            extract_plain_texts(pages),
            self.extractor,
            self.summary,
        )
