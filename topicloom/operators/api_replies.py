"""Parse pages and search results from the raw JSON replies of an encyclopedia API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions import strict_json
from topicloom.functions.arrays import let


def _parse_page_reply(reply: Column) -> Column:
    def build_page_struct(page: Column, wikitext: Column) -> Column:
        has_text = wikitext.isNotNull()
        return F.struct(
            F.when(reply.isNull(), "retry")
            .when(has_text, "ok")
            .otherwise("no_page")
            .alias("status"),
            F.when(has_text, strict_json.as_long(page["pageid"])).alias("page_id"),
            F.when(has_text, strict_json.as_string(page["title"])).alias("title"),
            wikitext.alias("wikitext"),
        )

    def parse_latest_revision(page: Column) -> Column:
        latest_revision = F.try_element_at(
            strict_json.array_elements(page["revisions"]), F.lit(-1)
        )
        content = strict_json.member(latest_revision, "*")
        return let(
            content, lambda text: build_page_struct(page, strict_json.as_string(text))
        )

    pages = strict_json.member(strict_json.member(reply, "query"), "pages")
    page = strict_json.members(
        strict_json.first_member(pages), "pageid", "title", "revisions"
    )
    return let(page, parse_latest_revision)


def parse_fetched_pages(replies: DataFrame) -> DataFrame:
    """Return ``(fetch_id, fetched_at, status, page_id, title, wikitext)`` for each page request.

    The status is ``retry`` for invalid JSON, ``no_page`` if the reply has no text, otherwise ``ok``.
    """
    page = let(strict_json.parse_document(F.col("reply")), _parse_page_reply)
    return replies.filter(F.col("api_action") == "query").select(
        "fetch_id", "fetched_at", F.inline(F.array(page))
    )


def get_latest_fetches(replies: DataFrame) -> DataFrame:
    """Return the latest ``fetch`` for each ``title``, breaking ties by the highest ``fetch_id``."""
    latest = F.max(F.struct("fetched_at", "fetch_id", "page_id", "wikitext"))
    return (
        parse_fetched_pages(replies)
        .dropna(subset="title")
        .groupBy("title")
        .agg(latest.alias("fetch"))
    )


def _parse_search_results(reply: Column) -> Column:
    """Return the array in the second element of a search reply, or null if there is none."""
    return strict_json.array_elements(
        F.get(strict_json.array_elements(strict_json.parse_document(reply)), 1)
    )


def count_search_attempts(replies: DataFrame) -> DataFrame:
    """Return ``(topic, n_attempts, answered)`` for each searched topic."""
    searches = replies.filter(F.col("api_action") == "opensearch")
    return searches.groupBy(F.col("asked").alias("topic")).agg(
        F.count("*").alias("n_attempts"),
        F.bool_or(_parse_search_results(F.col("reply")).isNotNull()).alias("answered"),
    )


def count_found_titles(replies: DataFrame) -> DataFrame:
    """Return ``(title, n_searches)``: the number of search replies that contain each title."""
    search_result = F.explode(
        F.array_distinct(_parse_search_results(F.col("reply")))
    ).alias("listed")
    return (
        replies.filter(F.col("api_action") == "opensearch")
        .select(search_result)
        .groupBy(strict_json.as_string(F.col("listed")).alias("title"))
        .agg(F.count("*").alias("n_searches"))
        .dropna()
    )
