"""Stream that builds fact posts from live API replies, without a stored encyclopedia.

A search reply lists titles, and a page reply contains either text or a redirect. They can arrive
in either order, with unbounded delay. Each page is therefore summarized on arrival and its text
discarded, and a title's post is written in the batch that completes its redirect chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.titles import redirect_target
from topicloom.operators.api_replies import parse_fetched_pages, count_found_titles
from topicloom.operators.keywords import KeywordExtractor
from topicloom.operators.knowledge import extract_plain_texts, summarize_pages
from topicloom.operators.layout import join_skewed, spread
from topicloom.sources.chain_ends import RedirectChainTable
from topicloom.sources.lookup import LookupTable
from topicloom.sources.tables import read_table, stream_table
from topicloom.streaming.outlet import POSTS_PER_FILE, FactPostSink
from topicloom.streaming.runner import Pace, run
from topicloom.workspace import (
    SizedDataFrame,
    run_concurrently,
    measure_size,
    new_scratch_path,
    snapshot,
)

# In this table, page_id is the fetch_id of the reply that returned the page.
PAGES_SCHEMA = (
    "title string, fetched_at timestamp_ntz, page_id long, target string, "
    "keywords array<string>, phrases array<string>"
)
POST_COLUMNS = {"keywords": "word_post", "phrases": "phrase_post"}


class ApiReplyProcessor:
    """Maintains the ``found``, ``pages`` and ``chains`` tables and keeps landed posts in sync.

    A batch reads only the rows for its own titles and for titles whose redirect chains it affects.
    The title cache (``memo``) is loaded once, when the stream first starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        sink: FactPostSink,
        summary: str,
    ):
        self.outlet = sink
        self.post_column = POST_COLUMNS[summary]
        self.extractor = KeywordExtractor(read_table(spark, data_dir, "word_lexicon"))
        self.memo = LookupTable(spark, f"{out_dir}/memo", "title string", "title")
        if self.memo.newest_version() is None:
            self.memo.commit(read_table(spark, data_dir, "title_memo"))
        self.found = LookupTable(spark, f"{out_dir}/found", "title string", "title")
        self.pages = LookupTable(
            spark, f"{out_dir}/pages", PAGES_SCHEMA, "title", _get_earliest_fetches
        )
        self.chains = RedirectChainTable(spark, f"{out_dir}/chains")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        replies = spread(batch, "fetch_id")
        new_titles, changed_titles = run_concurrently(
            batch.sparkSession,
            lambda: self._add_titles(replies, batch_id),
            lambda: self._add_pages(replies, batch_id),
        )
        affected = snapshot(
            new_titles.union(self.found.rows_for(changed_titles, before=batch_id))
        )
        chains = snapshot(self.chains.by_title.rows_for(affected, before=batch_id + 1))
        pages = self.pages.rows_for(
            chains.select(F.col("end").alias("title")), before=batch_id + 1
        )
        posts = build_title_posts(affected.frame, chains.frame, pages)
        texts = posts.select("title", F.col(self.post_column).alias("text"))
        self.outlet.revise(snapshot(texts), batch_id)

    def _add_titles(self, replies: DataFrame, batch_id: int) -> DataFrame:
        """Commit and return the titles that are neither cached nor found by an earlier batch."""
        titles = snapshot(count_found_titles(replies).select("title"))
        known = self.memo.rows_for(titles).union(
            self.found.rows_for(titles, before=batch_id)
        )
        return self.found.commit(titles.frame.join(known, "title", "anti"), batch_id)

    def _add_pages(self, replies: DataFrame, batch_id: int) -> SizedDataFrame:
        """Commit pages that are their title's earliest fetch, and return the affected titles."""
        fetched = parse_fetched_pages(replies).dropna(subset="title")
        fetched = fetched.selectExpr(
            "title", "fetched_at", "fetch_id AS page_id", "wikitext"
        )
        fetched = snapshot(_get_earliest_fetches(fetched))
        sort_key = F.struct("fetched_at", "page_id")
        existing = self.pages.rows_for(fetched, before=batch_id).select(
            "title", sort_key.alias("held")
        )
        earliest = fetched.frame.join(existing, "title", "left")
        earliest = earliest.filter(
            F.col("held").isNull() | (sort_key < F.col("held"))
        ).drop("held")
        pages = self.pages.commit(self._summed_up(earliest), batch_id)
        return measure_size(
            self.chains.add(measure_size(pages.select("title", "target")), batch_id)
        )

    def _summed_up(self, fetched: DataFrame) -> DataFrame:
        pages = snapshot(
            fetched.withColumn("target", redirect_target(F.col("wikitext")))
        ).frame
        texts = extract_plain_texts(
            spread(pages.filter(F.col("target").isNull()), "page_id")
        )
        for summary in POST_COLUMNS:
            pages = pages.join(
                summarize_pages(texts, self.extractor, summary), "page_id", "left"
            )
        return pages


def _get_earliest_fetches(pages: DataFrame) -> DataFrame:
    other_columns = pages.drop("title", "fetched_at", "page_id").columns
    earliest = F.min(F.struct("fetched_at", "page_id", *other_columns)).alias("first")
    return pages.groupBy("title").agg(earliest).select("title", "first.*")


def build_title_posts(
    titles: DataFrame, chains: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return ``(title, status, final_title, word_post, phrase_post)`` for each title.

    Posts are built from the earliest fetch of each page. The status is ``ready``, ``cycle``, or
    ``waiting`` while a page in the redirect chain has not arrived.
    """
    resolved = titles.join(chains, "title", "left").fillna({"status": "waiting"})
    final_pages = pages.selectExpr("title AS end", *POST_COLUMNS)
    ready_columns = {"final_title": F.col("end")}
    ready_columns |= {
        name: F.concat_ws(" ", "title", summary)
        for summary, name in POST_COLUMNS.items()
    }
    is_ready = F.col("status") == "ready"
    return join_skewed(resolved, final_pages, "end", "left").select(
        "title",
        "status",
        *(F.when(is_ready, col).alias(name) for name, col in ready_columns.items()),
    )


def crawl_reply_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = Pace(),
    posts_per_file: int = POSTS_PER_FILE,
    summary: str = "keywords",
) -> DataFrame:
    """Write a ``keywords`` or ``phrases`` post for each found title that is not already cached.

    Returns the result of ``build_title_posts`` for all such titles so far. If an earlier fetch of
    a page arrives late, the lines derived from that page are replaced or deleted, so the landing
    directory eventually contains exactly the ready posts.
    """
    out_dir = out_dir or new_scratch_path(spark, "crawl")
    sink = FactPostSink(spark, out_dir, landing_dir, posts_per_file)
    processor = ApiReplyProcessor(spark, data_dir, out_dir, sink, summary)
    replies = stream_table(spark, data_dir, "api_replies", pace.files_per_batch)
    run(replies, processor.process, out_dir, pace)
    return build_title_posts(
        processor.found.read(), processor.chains.by_title.read(), processor.pages.read()
    )
