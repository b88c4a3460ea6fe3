"""Look up encyclopedia pages by title, and keep the page store up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.api_replies import get_latest_fetches
from topicloom.operators.layout import KeyCounts, join_similar_size, spread
from topicloom.sources.page_store import PageStore
from topicloom.sources.tables import read_table, stream_table
from topicloom.sources.versioned import AppendTable
from topicloom.streaming.runner import Pace, run
from topicloom.workspace import new_scratch_path, snapshot

RESPONSES_SCHEMA = "fetch_id long, asked string, status string, final_title string, hops int, text string"


def resolve_page_requests(requests: DataFrame, store: PageStore) -> DataFrame:
    """Add ``status``, ``final_title``, ``hops`` and plain ``text`` for the title in ``asked``.

    The title must match exactly, otherwise the status is ``no_page``. Titles are deduplicated, so
    each is looked up only once.
    """
    counts = snapshot(requests.groupBy("asked").count(), total=F.sum("count"))
    matches = store.look_up(counts.select(F.col("asked").alias("title")))
    responses = snapshot(matches.withColumnRenamed("title", "asked"))
    key_counts = KeyCounts(counts.frame, counts.totals["total"] or 0)
    joined = join_similar_size(
        requests, responses, ["asked"], "left", key_counts
    ).fillna({"status": "no_page"})
    return joined.select(*requests.columns, *matches.columns[1:])


def look_up_title(spark: SparkSession, store_dir: str, title: str) -> DataFrame:
    """Look up a single title in a page store written by an earlier job."""
    request = spark.range(1, numPartitions=1).select(F.lit(title).alias("asked"))
    return resolve_page_requests(request, PageStore.open(spark, store_dir))


def lookup_page_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append a response to ``answers`` for each logged page request, and return the whole table.

    Pages are read from the store at ``store_dir``, which is refreshed first.
    """
    out_dir = out_dir or new_scratch_path(spark, "lookups")
    store = PageStore.of(
        read_table(spark, data_dir, "wiki_pages"), store_dir or f"{out_dir}/store"
    )
    responses = AppendTable(spark, f"{out_dir}/answers", RESPONSES_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        responses.commit(resolve_page_requests(batch, store), batch_id)

    replies = stream_table(spark, data_dir, "api_replies", pace.files_per_batch)
    requests = replies.filter(F.col("api_action") == "query").select(
        "fetch_id", "asked"
    )
    run(requests, process_batch, out_dir, pace)
    return responses.read()


def refresh_pages_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert fetched pages into the page store as they arrive, and return the store's listing.

    The latest text per title is kept. A new page resolves the redirect chains waiting on it, and
    a changed redirect updates the chains that pass through it. A batch reads and writes only those
    chains, and becomes visible to readers of the store atomically. A new edition of the store
    reprocesses all replies.
    """
    store_dir = store_dir or f"{out_dir or new_scratch_path(spark, 'refreshed')}/store"
    store = PageStore.of(read_table(spark, data_dir, "wiki_pages"), store_dir)

    def process_batch(batch: DataFrame, _: int) -> None:
        latest_fetches = get_latest_fetches(spread(batch, "fetch_id")).select(
            "title", "fetch.*"
        )
        store.add(latest_fetches.withColumnRenamed("fetched_at", "stored_at"))

    replies = stream_table(spark, data_dir, "api_replies", pace.files_per_batch)
    run(replies, process_batch, store.edition, pace)
    return store.listing()
