"""Jobs that search and maintain the stored encyclopedia and summarize its pages as fact posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.titles import find, normalize_title
from topicloom.functions.tokens import ascii_lower
from topicloom.functions.urls import encode_query_parameter
from topicloom.operators import redirects
from topicloom.operators.api_replies import (
    parse_fetched_pages,
    count_found_titles,
    get_latest_fetches,
    count_search_attempts,
)
from topicloom.operators.knowledge import PostGenerator, titles_by_topic
from topicloom.operators.layout import spread, with_group_size
from topicloom.plans.keywords import (
    context_extractor,
    keyword_extractor,
    request_topics,
)
from topicloom.sources import landing
from topicloom.sources.tables import SCHEMAS, read_table
from topicloom.sources.versioned import AppendTable, UpsertTable
from topicloom.workspace import new_scratch_path, save, scratch_scope, snapshot

PAGE_STORE_SCHEMA = f"{SCHEMAS['wiki_pages']}, outcome string"


def find_title_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first case-sensitive and case-insensitive match of each page's title in its text."""
    text, title = F.col("wikitext"), F.col("title")
    return spread(read_table(spark, data_dir, "wiki_pages"), "page_id").select(
        "page_id",
        find(text, title).alias("exact_index"),
        find(ascii_lower(text), ascii_lower(title)).alias("folded_index"),
    )


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize stored and requested titles, and count the raw variants of each."""
    fetches = read_table(spark, data_dir, "api_replies").filter(
        F.col("api_action") == "query"
    )
    stored_titles = read_table(spark, data_dir, "wiki_pages").select(
        F.col("title").alias("raw_title")
    )
    titles = stored_titles.union(fetches.select("asked")).distinct()
    normalized = titles.withColumn("normal_title", normalize_title(F.col("raw_title")))
    return with_group_size(normalized, "normal_title", "n_spellings")


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page's redirect chain, flagging cycles and missing targets."""
    return redirects.resolve_redirect_chains(
        read_table(spark, data_dir, "wiki_pages")
    ).drop("title")


def redirect_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each missing redirect target and each cycle with the number of titles affected.

    Fetching the page or breaking the cycle fixes all of them, so the count helps prioritize fixes.
    """
    return redirects.find_broken_redirects(read_table(spark, data_dir, "wiki_pages"))


def search_topic_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first ten titles that start with each requested topic."""
    topics = request_topics(spark, data_dir).select("topic").distinct()
    return titles_by_topic(read_table(spark, data_dir, "wiki_pages")).join(
        topics, "topic"
    )


def build_post_generator(
    spark: SparkSession,
    data_dir: str,
    summary: str = "keywords",
    in_context: bool = False,
) -> PostGenerator:
    """Build a generator that creates fact posts from the stored pages."""
    extractor = (context_extractor if in_context else keyword_extractor)(
        spark, data_dir
    )
    return PostGenerator(read_table(spark, data_dir, "wiki_pages"), extractor, summary)


def generate_page_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    summary: str = "keywords",
    in_context: bool = False,
) -> DataFrame:
    """Write a fact post per title to the ``posts`` table and as JSON ``lines`` for ingestion.

    Part-of-speech tags come from the lexicon, or from the tagger if ``in_context`` is set.
    """
    out_dir = out_dir or new_scratch_path(spark, "facts")
    with scratch_scope():
        generator = build_post_generator(spark, data_dir, summary, in_context)
        posts = save(generator.for_all_titles(), f"{out_dir}/posts")
    lines = landing.to_json_lines(posts.withColumnRenamed("post_text", "text"))
    landing.write_lines(lines, f"{out_dir}/lines")
    return posts


def generate_phrase_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write fact posts from key phrases, which preserve multi-word names, padded with keywords."""
    return generate_page_posts(spark, data_dir, out_dir, summary="both")


def extract_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the page from each API reply, distinguishing missing pages from retryable failures."""
    replies = spread(read_table(spark, data_dir, "api_replies"), "fetch_id")
    return parse_fetched_pages(replies).drop("fetched_at")


def merge_replies(store: UpsertTable, replies: DataFrame) -> None:
    """Upsert, by title, the fetched pages that are newer than the stored ones."""
    latest_fetches = get_latest_fetches(replies)
    is_new = F.col("stored_at").isNull()
    outcome = (
        F.when(is_new, "inserted")
        .when(F.col("fetch.wikitext").eqNullSafe(F.col("wikitext")), "kept")
        .otherwise("updated")
    )
    upserts = latest_fetches.join(store.read(), "title", "left").filter(
        is_new | (F.col("fetch.fetched_at") > F.col("stored_at"))
    )
    store.commit(
        upserts.select(
            F.coalesce("page_id", "fetch.page_id").alias("page_id"),
            "title",
            F.col("fetch.fetched_at").alias("stored_at"),
            "fetch.wikitext",
            outcome.alias("outcome"),
        )
    )


def refresh_page_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the encyclopedia into a table keyed by title and upsert the newly fetched pages."""
    out_dir = out_dir or new_scratch_path(spark, "page-store")
    store = UpsertTable(spark, f"{out_dir}/pages", PAGE_STORE_SCHEMA, ["title"])
    existing_pages = read_table(spark, data_dir, "wiki_pages")
    store.commit(existing_pages.withColumn("outcome", F.lit("kept")), version=0)
    merge_replies(store, spread(read_table(spark, data_dir, "api_replies"), "fetch_id"))
    return store.read().select("title", "outcome", "wikitext")


def pending_topic_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested topics with no successful search yet, each with its search query.

    ``n_requests`` counts the requests for a topic, and ``n_attempts`` its failed searches.
    """
    requests_by_topic = request_topics(spark, data_dir).groupBy("topic")
    topics = requests_by_topic.agg(F.count_distinct("request_id").alias("n_requests"))
    attempts = count_search_attempts(read_table(spark, data_dir, "api_replies"))
    search_status = topics.join(attempts, "topic", "left").fillna(
        {"n_attempts": 0, "answered": False}
    )
    pending = search_status.filter(~F.col("answered")).drop("answered")
    return pending.withColumn(
        "search_query", encode_query_parameter("search", F.col("topic"))
    )


def pending_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search result titles missing from ``title_memo``, each with its fetch query."""
    found_titles = count_found_titles(read_table(spark, data_dir, "api_replies"))
    pending = found_titles.join(
        read_table(spark, data_dir, "title_memo"), "title", "anti"
    )
    return pending.withColumn(
        "fetch_query", encode_query_parameter("titles", F.col("title"))
    )


def upsert_title_memo(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a fact post to the persistent ``memo`` table for each new search result title."""
    out_dir = out_dir or new_scratch_path(spark, "memo")
    memo = AppendTable(
        spark, f"{out_dir}/memo", f"{SCHEMAS['title_memo']}, is_new boolean"
    )
    existing_posts = read_table(spark, data_dir, "title_memo")
    memo.commit(existing_posts.withColumn("is_new", F.lit(False)), version=0)
    found_titles = count_found_titles(read_table(spark, data_dir, "api_replies"))
    new_titles = snapshot(found_titles.join(memo.read(), "title", "anti"))
    posts = build_post_generator(spark, data_dir).for_titles(new_titles)
    memo.commit(posts.withColumn("is_new", F.lit(True)))
    return memo.read()
