"""Stream that generates fact posts for submitted posts and writes them out for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.keywords import KeywordExtractor
from topicloom.operators.knowledge import (
    compose_posts,
    extract_plain_texts,
    submitted_texts,
)
from topicloom.sources.lookup import LookupTable
from topicloom.sources.page_store import PageStore
from topicloom.sources.tables import SCHEMAS, read_table, stream_table
from topicloom.sources.versioned import UpsertTable
from topicloom.streaming.outlet import POSTS_PER_FILE, FactPostSink
from topicloom.streaming.runner import Pace, run
from topicloom.workspace import (
    SizedDataFrame,
    run_concurrently,
    measure_size,
    new_scratch_path,
    snapshot,
)


class FactPostGenerator:
    """Looks up the topics of each batch and writes one fact post per newly matched title.

    ``memo`` caches every generated text, and ``hits`` counts the matches per title. Version 0 of
    the cache holds the results of earlier runs, so a batch commits as version ``batch_id + 1``.
    A batch reads only the page store and history rows needed for its own topics and titles.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        store_dir: str,
        sink: FactPostSink,
        summary: str,
    ):
        self.outlet = sink
        self.summary = summary
        self.memo = LookupTable(
            spark, f"{out_dir}/memo", SCHEMAS["title_memo"], "title"
        )
        self.hits = UpsertTable(
            spark,
            f"{out_dir}/hits",
            "title string, hits long",
            ["title"],
            {"hits": F.sum},
        )
        pages = read_table(spark, data_dir, "wiki_pages")
        self.store, self.extractor, _ = run_concurrently(
            spark,
            lambda: PageStore.of(pages, store_dir),
            lambda: KeywordExtractor(read_table(spark, data_dir, "word_lexicon")),
            lambda: self.memo.commit(
                read_table(spark, data_dir, "title_memo"), version=0
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        request_topics = self.extractor.topics(submitted_texts(batch), "request_id")
        topic_counts = snapshot(request_topics.groupBy("topic").count())
        matches = self.store.titles_for(topic_counts).join(topic_counts.frame, "topic")
        hits = self.hits.commit(
            matches.groupBy("title").agg(F.sum("count").alias("hits")), version
        )
        titles = measure_size(hits.select("title"))

        cached = self.memo.rows_for(titles, before=version)
        uncached_titles = titles.narrowed(titles.frame.join(cached, "title", "anti"))
        generated, pending_titles = run_concurrently(
            batch.sparkSession,
            lambda: self.memo.commit(self._generate(uncached_titles), version),
            lambda: self.outlet.unlanded(titles, version),
        )
        texts = cached.withColumn("from_memo", F.lit(True))
        texts = texts.unionByName(generated.withColumn("from_memo", F.lit(False)))
        self.outlet.land(texts.join(pending_titles.frame, "title", "semi"), version)

    def _generate(self, titles: SizedDataFrame) -> DataFrame:
        """Generate posts for the titles that resolve to a page, reading only those pages."""
        chain_ends, pages = (
            df.withColumnRenamed("final_title", "page_id")
            for df in self.store.follow(titles)
        )
        resolved = chain_ends.dropna(subset="page_id")
        return compose_posts(
            resolved, extract_plain_texts(pages), self.extractor, self.summary
        )


def knowledge_post_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    pace: Pace = Pace(),
    posts_per_file: int = POSTS_PER_FILE,
    summary: str = "keywords",
    store_dir: str | None = None,
) -> DataFrame:
    """Write fact posts for new texts in the request log, and return all posts written so far.

    New posts summarize their page by its ``keywords``, its ``phrases`` or ``both``. Pages are read
    from the store at ``store_dir``, which is refreshed first.
    """
    out_dir = out_dir or new_scratch_path(spark, "knowledge")
    sink = FactPostSink(spark, out_dir, landing_dir, posts_per_file)
    generator = FactPostGenerator(
        spark, data_dir, out_dir, store_dir or f"{out_dir}/store", sink, summary
    )
    requests = stream_table(spark, data_dir, "service_requests", pace.files_per_batch)
    run(requests, generator.process, out_dir, pace)
    return sink.landed().join(generator.hits.read(), "title")
