import json
import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import small_model
from tests.plain_knowledge import crawled_posts, requested_facts
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    read_lines_by_file,
    metered,
    name_of,
    collect_rows,
    read_stored_rows,
)
from topicloom.operators.posts import IdCollisionError
from topicloom.plans import ingestion
from topicloom.plans.encyclopedia import build_post_generator
from topicloom.sources import files, landing
from topicloom.sources.lookup import LookupTable
from topicloom.sources.models import read_generation
from topicloom.sources.registry import Registry
from topicloom.sources.versioned import AppendTable
from topicloom.streaming import (
    classification,
    classification_sql,
    crawling,
    knowledge,
    posts,
    posts_sql,
)
from topicloom.streaming.outlet import FactPostSink
from topicloom.streaming.runner import Pace
from topicloom.workspace import measure_size

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def run_with_injected_crash(
    run, data_dir, own_dir, table, monkeypatch, owner=AppendTable, step="commit"
):
    """Stream a table in two halves, crash in the second right after ``step`` completes, then restart.

    The second half simulates a backfill: its file is a month older than the first.
    """
    Path(own_dir).mkdir()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem != table:
            Path(own_dir, path.name).symlink_to(path)
    rows = read_stored_rows(data_dir, table)
    add_rows(own_dir, **{table: rows[1::2]})
    run()

    add_rows(own_dir, days_old=30, **{table: rows[::2]})
    original_step = getattr(owner, step)

    def run_step_then_crash(*args, **kwargs):
        original_step(*args, **kwargs)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(owner, step, run_step_then_crash)
        run()
    return run()


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (posts.convert_posts_stream, "post_lines", posts_sql.DISTINCT_POSTS),
        (posts.document_frequency_stream, "posts", posts_sql.WORD_FREQUENCIES),
        (posts.cluster_hourly_volume_stream, "posts", posts_sql.HOURLY_VOLUMES),
        (
            classification.classify_request_stream,
            "service_requests",
            classification_sql.LATEST_MODEL_REPLIES,
        ),
        (
            classification.classify_model_swap_stream,
            "service_requests",
            classification_sql.SWAPPED_MODEL_REPLIES,
        ),
    ],
    ids=name_of,
)
def test_stream_matches_sql_after_crash_recovery(
    spark, data_dir, own_dir, out_dir, monkeypatch, job, table, sql
):
    run = partial(job, spark, own_dir, out_dir)
    assert_matches_sql(
        run_with_injected_crash(run, data_dir, own_dir, table, monkeypatch),
        data_dir,
        sql,
    )


def test_facts_are_written_exactly_once_after_crash(
    spark, data_dir, own_dir, out_dir, monkeypatch
):
    run = partial(knowledge.knowledge_post_stream, spark, own_dir, out_dir)
    facts_df = run_with_injected_crash(
        run,
        data_dir,
        own_dir,
        "service_requests",
        monkeypatch,
        owner=landing,
        step="deliver",
    )
    assert_rows_equal(facts_df.drop("post_id"), requested_facts(data_dir))
    assert max(map(len, read_lines_by_file(f"{out_dir}/landing"))) <= 11
    converted_df = ingestion.convert_folder(
        spark, f"{out_dir}/landing", f"{out_dir}/converted"
    )
    assert_rows_equal(
        converted_df,
        collect_rows(facts_df.filter("post_id < 0").select("post_id", "post_text")),
    )
    expected_memo = dict(
        read_stored_rows(data_dir, "title_memo")
        + collect_rows(facts_df.select("title", "post_text"))
    )
    memo_df = spark.read.parquet(f"{out_dir}/memo", recursiveFileLookup=True)
    assert_rows_equal(memo_df.select("title", "post_text"), expected_memo.items())


def test_crawled_titles_are_written_exactly_once_after_crash(
    spark, data_dir, own_dir, out_dir, monkeypatch
):
    run = partial(crawling.crawl_reply_stream, spark, own_dir, out_dir)
    crawled_df = run_with_injected_crash(
        run, data_dir, own_dir, "api_replies", monkeypatch
    )
    assert_rows_equal(crawled_df, crawled_posts(data_dir))
    assert_rows_equal(
        crawled_df.select("word_post").dropna(), zip(read_output_texts(out_dir))
    )


def page(number, title, text):
    reply = {"query": {"pages": {"1": {"title": title, "revisions": [{"*": text}]}}}}
    return number, at(number), "query", None, json.dumps(reply)


def read_output_texts(out_dir):
    records = [
        json.loads(line)
        for lines in read_lines_by_file(f"{out_dir}/landing")
        for line in lines
    ]
    assert len({post["id"] for post in records}) == len(records)
    return sorted(post["text"] for post in records)


def test_late_arriving_earlier_fetch_replaces_and_retracts_lines(
    spark, own_dir, tmp_path, monkeypatch
):
    out_dir = str(tmp_path / "100% out")
    run = partial(
        crawling.crawl_reply_stream, spark, own_dir, out_dir, posts_per_file=2
    )
    search_reply = (50, at(50), "opensearch", "a", '["a", ["A", "B", "C", "D", "E"]]')
    texts = {"A": "#REDIRECT [[B]]", "B": "bee", "C": "sea", "D": "dee", "E": "eel"}
    add_rows(own_dir, title_memo=[], word_lexicon=[])
    add_rows(
        own_dir,
        api_replies=[search_reply, *map(page, range(20, 25), texts, texts.values())],
    )
    run()
    assert read_output_texts(out_dir) == ["A bee", "B bee", "C sea", "D dee", "E eel"]

    earlier_replies = [
        page(1, "B", "wasp"),
        page(2, "C", "#REDIRECT [[F]]"),
        page(3, "D", "dee"),
    ]
    add_rows(own_dir, api_replies=[*earlier_replies, page(99, "E", "later")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "replace", None)
        run()
    assert_rows_equal(run(), crawled_posts(own_dir))
    assert read_output_texts(out_dir) == ["A wasp", "B wasp", "D dee", "E eel"]
    converted_df = ingestion.convert_folder(
        spark, f"{out_dir}/landing", f"{out_dir}/converted"
    )
    assert_rows_equal(converted_df.select("text"), zip(read_output_texts(out_dir)))


@pytest.mark.parametrize("limit", [10**9, 0], ids=["broadcast", "shuffled"])
def test_retraction_rewrites_only_affected_files(
    spark, out_dir, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    for name, ids, per_file in (("small", range(9), 3), ("large", range(9, 50_000), 0)):
        ids_df = spark.range(ids.start, ids.stop, numPartitions=1)
        lines = landing.to_json_lines(ids_df.selectExpr("id post_id", "'é' text"))
        landing.deliver(lines, out_dir, name, per_file)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out_dir).rglob("part-*")
    }
    retracted_ids = {0, 1, 2, 4, 20_000, -1}
    for _ in range(2):
        ids = measure_size(spark.createDataFrame(zip(retracted_ids), "post_id long"))
        landing.withdraw(ids, out_dir, ["small", "large", "never made"])
    remaining_ids = [
        json.loads(line)["id"]
        for lines in read_lines_by_file(out_dir)
        for line in lines
    ]
    assert sorted(remaining_ids) == [
        post_id for post_id in range(50_000) if post_id not in retracted_ids
    ]
    assert sorted(os.listdir(out_dir)) == ["large", "small"]
    assert (
        sum(path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items())
        == 1
    )
    assert landing.read_lines(spark, out_dir).count() == len(remaining_ids)


def test_title_stays_pending_until_redirect_chain_resolves(spark, own_dir, out_dir):
    search_reply = (
        1,
        at(1),
        "opensearch",
        "a",
        '["a", ["A", "Loop", "Known", "Never"]]',
    )
    redirects = [page(2, "A", "#REDIRECT [[B]]"), page(3, "B", "#redirect [[C#top]]")]
    add_rows(own_dir, title_memo=[("Known", "Known")], word_lexicon=[])
    add_rows(
        own_dir,
        api_replies=[search_reply, *redirects, page(4, "Loop", "#REDIRECT [[Loop]]")],
    )
    late_replies = [
        page(6, "C", "later"),
        page(5, "C", "big cat " * 3),
        (7, at(7), "query", "C", "{"),
    ]
    add_rows(own_dir, api_replies=late_replies)
    assert_rows_equal(
        crawling.crawl_reply_stream(
            spark, own_dir, out_dir, pace=ONE_FILE_PER_BATCH, summary="phrases"
        ),
        [
            ("A", "ready", "C", "A cat big", "A big cat"),
            ("Loop", "cycle", None, None, None),
            ("Never", "waiting", None, None, None),
        ],
    )
    converted_df = ingestion.convert_folder(
        spark, f"{out_dir}/landing", f"{out_dir}/converted"
    )
    assert_rows_equal(converted_df.select("text"), [("A big cat",)])


def test_sink_raises_on_title_id_collision(spark, out_dir, monkeypatch):
    for module in ("operators.posts", "streaming.outlet"):
        monkeypatch.setattr(
            f"topicloom.{module}.negative_id", lambda title: -F.length(title)
        )
    sink = FactPostSink(spark, out_dir, None, 11)
    sink.land(
        spark.sql("SELECT 'Cats' title, 'Cats purr' post_text, false from_memo"), 0
    )
    with pytest.raises(IdCollisionError, match="Dogs"):
        sink.unlanded(measure_size(spark.sql("SELECT 'Dogs' title")), 1)


def test_batch_without_new_titles_reads_no_pages(spark, own_dir):
    add_rows(own_dir, wiki_pages=[(1, "Cats", at(0), "purr")], word_lexicon=[])
    generator = build_post_generator(spark, own_dir)
    generator.pages = generator.pages.filter(F.raise_error(F.col("wikitext")).isNull())
    assert (
        collect_rows(
            generator.for_titles(measure_size(spark.sql("SELECT 'Dogs' title")))
        )
        == []
    )


def test_batch_shuffle_size_does_not_grow_with_history(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    seen_ids = LookupTable(session, f"{out_dir}/seen", "post_id long", "post_id")
    sink = FactPostSink(session, out_dir, None, 0)
    rows_shuffled = []
    for batch_id in range(5):
        # Post 0 is redelivered in every batch, so the id range spans the whole history.
        batch_df = session.range(batch_id * 500, batch_id * 500 + 500).toDF("post_id")
        batch_df = batch_df.union(session.range(1))
        with metered(spark) as metrics:
            new_df = posts.deduplicate_across_batches(
                seen_ids, batch_df, batch_df, batch_id
            )
            titles_df = sink.unlanded(
                measure_size(new_df.selectExpr("string(post_id) title")), batch_id
            ).frame
            sink.land(
                titles_df.selectExpr("title", "title post_text", "false from_memo"),
                batch_id,
            )
        rows_shuffled.append(metrics["rows_shuffled"])
    assert 500 < rows_shuffled[1] and rows_shuffled[-1] < rows_shuffled[1] + 100


def test_two_streams_can_write_to_one_landing_folder(spark, own_dir, out_dir):
    add_rows(
        own_dir,
        service_requests=[(1, at(0), "GET", "/addtopic", "topic=&topic=cats", None)],
        wiki_pages=[
            (1, "Cats", at(0), "purr"),
            (2, "Catsup", at(0), "#REDIRECT [[Nowhere]]"),
        ],
        word_lexicon=[],
        title_memo=[],
    )
    for _ in range(2):
        knowledge.knowledge_post_stream(spark, own_dir, landing_dir=out_dir)
    texts = [
        json.loads(line)["text"]
        for lines in read_lines_by_file(out_dir)
        for line in lines
    ]
    assert texts == ["Cats purr"] * 2


def test_redelivered_post_counts_once_but_can_update_earliest_date(spark, own_dir):
    add_rows(own_dir, posts=[(1, None, None, at(50), "a b")])
    add_rows(own_dir, posts=[])
    add_rows(
        own_dir, posts=[(1, None, None, at(0), "A c"), (2, None, None, at(50), "b")]
    )
    early_date = at(0).date()
    late_date = at(50).date()
    frequencies_df = posts.document_frequency_stream(
        spark, own_dir, pace=ONE_FILE_PER_BATCH
    )
    assert_rows_equal(
        frequencies_df,
        [("a", 1, early_date), ("b", 2, late_date), ("c", 1, early_date)],
    )


def test_watch_folder_reads_only_new_files(spark, tmp_path, out_dir):
    (tmp_path / "in").mkdir()
    for name, expected in {"b": (1, "b", 1), "a": (1, "b", 2)}.items():
        (tmp_path / "in" / name).write_text(
            json.dumps({"id": 1, "text": name}) + f"\nbad {name}\n"
        )
        if name == "a":
            os.utime(tmp_path / "in" / name, (0, 1))
        assert_rows_equal(
            posts.watch_folder(spark, str(tmp_path / "in"), out_dir), [expected]
        )
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/*")
    assert_rows_equal(quarantine_df.select("raw_line"), [("bad a",), ("bad b",)])


def test_requests_use_point_in_time_model_and_get_json_replies(spark, own_dir, out_dir):
    add_rows(own_dir, **small_model.TABLES)
    assert sorted(
        collect_rows(classification.classify_model_swap_stream(spark, own_dir, out_dir))
    ) == [
        (0, None, "no_model", None, None),
        (1, 1, "ok", 2, 0.0),
        (2, 2, "ok", 7, 0.0),
        (3, 2, "no_known_terms", None, None),
        (4, 2, "bad_request", None, None),
        (5, None, "bad_request", None, None),
    ]
    replies_df = spark.read.parquet(f"{out_dir}/replies/*")
    replies = dict(collect_rows(replies_df.select("request_id", "reply")))
    assert json.loads(replies[2]) == {"cluster_id": "7", "score": "0.0"}
    assert json.loads(replies[4]) == {"error": "bad_request"}


def test_stream_reloads_model_published_between_batches(
    spark, own_dir, tmp_path, monkeypatch
):
    add_rows(own_dir, **{**small_model.TABLES, "service_requests": []})
    for request_id in (1, 2):
        request = (
            request_id,
            at(0),
            "POST",
            "/cluster_tweet",
            None,
            '{"id": 1, "tweet": "dog"}',
        )
        add_rows(own_dir, service_requests=[request])
    registry = Registry(spark, str(tmp_path / "registry"))
    original_process = classification.ClassificationResponder.process

    def process_then_publish(responder, batch_df, batch_id):
        original_process(responder, batch_df, batch_id)
        registry.publish(read_generation(spark, own_dir, min(batch_id + 1, 2)))

    monkeypatch.setattr(
        classification.ClassificationResponder, "process", process_then_publish
    )
    replies_df = classification.classify_request_stream(
        spark, own_dir, pace=ONE_FILE_PER_BATCH, registry_dir=registry.folder
    )
    assert_rows_equal(replies_df.select("request_id", "cluster_id"), [(1, 2), (2, 7)])
