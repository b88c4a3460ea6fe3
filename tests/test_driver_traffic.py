from pyspark.sql import functions as F

from tests.support import add_rows, assert_rows_equal, at, metered, get_physical_plan
from topicloom.operators import redirects
from topicloom.sources.page_store import PageStore
from topicloom.sources.tables import read_table
from topicloom.streaming.pages import resolve_page_requests


def test_long_redirect_chain_does_not_rescan_resolved_rows(spark):
    is_redirect = F.col("id").between(1, 32)
    steps_df = spark.range(50_000).select(
        "id",
        F.when(is_redirect, F.col("id") - 1).otherwise(F.col("id")).alias("reached"),
        F.when(is_redirect, "open").otherwise("ready").alias("status"),
        is_redirect.cast("long").alias("hops"),
    )
    with metered(spark) as metrics:
        resolved_df = redirects.jump_to_ends(steps_df, "id")
    assert_rows_equal(
        resolved_df.filter("hops > 0"), [(i, 0, "ready", i) for i in range(1, 33)]
    )
    assert resolved_df.count() == 50_000
    assert metrics["rows_read"] < 4 * 50_000


def test_large_lookup_does_not_broadcast_page_texts(
    spark, own_dir, out_dir, monkeypatch
):
    monkeypatch.setattr("topicloom.operators.layout.PEER_BROADCAST_BYTES", 0)
    pages = [(1, "Cat", at(0), "Purrs"), (2, "Puss", at(0), "#REDIRECT [[Cat]]")]
    add_rows(own_dir, wiki_pages=pages)
    store = PageStore.of(read_table(spark, own_dir, "wiki_pages"), out_dir)
    requests_df = spark.createDataFrame(
        [("Puss",), ("Puss",), ("Dog",), (None,)], "asked string"
    )
    responses_df = resolve_page_requests(requests_df, store)
    assert "ShuffledHashJoin [asked" in get_physical_plan(responses_df)
    missing = [(title, "no_page", None, None, None) for title in ("Dog", None)]
    assert_rows_equal(
        responses_df, [("Puss", "resolved", "Cat", 1, "Purrs")] * 2 + missing
    )
