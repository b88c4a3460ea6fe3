"""Correctness and read-cost tests for lookup tables, the page store and redirect chain tables."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.plain_text import clean_wikitext
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    metered,
    collect_rows,
    run_sql,
)
from tests.test_streams import ONE_FILE_PER_BATCH, page, run_with_injected_crash
from topicloom import cli
from topicloom.operators import redirects
from topicloom.sources import lookup
from topicloom.sources.chain_ends import RedirectChainTable
from topicloom.sources.lookup import LookupTable, keep_latest_by
from topicloom.sources.page_store import NoPageStore, PageStore
from topicloom.sources.tables import read_table
from topicloom.streaming import knowledge, pages, posts
from topicloom.streaming.outlet import FactPostSink
from topicloom.streaming.pages_sql import REFRESHED_LISTING, REQUESTED_PAGES
from topicloom.workspace import measure_size


def make_sized_df(spark, rows, schema):
    return measure_size(spark.createDataFrame(rows, schema).coalesce(1).cache())


@pytest.mark.parametrize("pushed_keys", [lookup.MAX_PUSHED_KEYS, 0])
def test_lookup_matches_filter_across_commits_and_compactions(
    spark, out_dir, limit_buckets, monkeypatch, pushed_keys
):
    monkeypatch.setattr(lookup, "MAX_PUSHED_KEYS", pushed_keys)
    monkeypatch.setattr(lookup, "KEYS_PER_SCAN", 60)
    monkeypatch.setattr(lookup, "CHEAP_ROWS_PER_KEY", 1)
    monkeypatch.setattr("topicloom.sources.versioned.MERGE_FACTOR", 2)
    limit_buckets(500)
    schema = "key string, version long"
    edge_case_keys = [None, "", "é'\\", "x" * 5000, "x" * 5001]
    table, latest_versions = (
        LookupTable(spark, out_dir, schema, "key", keep_latest_by("key")),
        {},
    )
    for version, keys in enumerate(
        [[*map(str, range(300)), *edge_case_keys], [], ["7", "", "new"]]
    ):
        table.commit(
            spark.createDataFrame([(key, version) for key in keys], schema), version
        )
        latest_versions |= dict.fromkeys(keys, version)
    assert_rows_equal(table.read(), latest_versions.items())
    for lookup_keys in (
        [],
        [None],
        ["absent"],
        ["7", "7", "new", *edge_case_keys[:4]],
        [*map(str, range(150))],
    ):
        result_df = table.rows_for(make_sized_df(spark, zip(lookup_keys), "key string"))
        assert_rows_equal(
            result_df,
            [
                row
                for row in latest_versions.items()
                if row[0] in lookup_keys and row[0] is not None
            ],
        )
    assert_rows_equal(
        table.rows_for(make_sized_df(spark, [("7",)], "key string"), before=2),
        [("7", 0)],
    )


def test_lookup_handles_empty_buckets_from_skew_and_narrower_key_type(
    spark, out_dir, limit_buckets
):
    limit_buckets(1000)
    table = LookupTable(spark, out_dir, "key long, id long", "key")
    table.commit(spark.range(3000).selectExpr("5L key", "id"))
    assert table.rows_for(make_sized_df(spark, [(5,), (6,)], "key int")).count() == 3000
    assert table.rows_for(make_sized_df(spark, [(6,)], "key int")).count() == 0


@pytest.mark.parametrize(
    "pushed_keys", [lookup.MAX_PUSHED_KEYS, 0], ids=["pages", "buckets"]
)
def test_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, limit_buckets, monkeypatch, pushed_keys
):
    monkeypatch.setattr(lookup, "MAX_PUSHED_KEYS", pushed_keys)
    limit_buckets(30_000)
    rows_read = []
    for size in (15_000, 150_000):
        seen_ids = LookupTable(spark, f"{tmp_path}/{size}", "post_id long", "post_id")
        for version in range(2):
            seen_ids.commit(
                spark.range(version * size, (version + 1) * size).toDF("post_id"),
                version,
            )
        # The batch repeats the oldest post, so its ID range spans the whole history.
        batch_df = spark.sql(f"SELECT explode(array(0L, {size}L, {2 * size}L)) post_id")
        with metered(spark) as metrics:
            assert collect_rows(
                posts.deduplicate_across_batches(seen_ids, batch_df, batch_df, 2)
            ) == [(2 * size,)]
        rows_read.append(metrics["rows_read"])
    assert rows_read[1] < 1.5 * rows_read[0]
    assert rows_read[1] < (3 * lookup.PAGE_ROWS if pushed_keys else 10_000)


def test_multi_scan_lookup_reads_one_parquet_page_per_key(
    spark, tmp_path, limit_buckets, monkeypatch
):
    monkeypatch.setattr(lookup, "KEYS_PER_SCAN", 8)
    limit_buckets(4_000_000)
    for size in (150_000, 1_500_000):
        table = LookupTable(spark, f"{tmp_path}/{size}", "id long", "id")
        table.commit(spark.range(size))
        keys = measure_size(
            spark.sql(f"SELECT explode(sequence(0, {size - 1}, {size // 30})) id")
        )
        with metered(spark) as metrics:
            assert_rows_equal(table.rows_for(keys), zip(range(0, size, size // 30)))
        assert metrics["rows_read"] <= (keys.rows + 1) * lookup.PAGE_ROWS


def test_bloom_filters_skip_files_without_matching_keys(spark, out_dir):
    table = LookupTable(spark, out_dir, "id long", "id")
    table.commit(spark.range(0, 200_000, 2))
    missing_keys = measure_size(
        spark.sql("SELECT explode(sequence(1L, 199999L, 9998L)) id")
    )
    with metered(spark) as metrics:
        assert collect_rows(table.rows_for(missing_keys)) == []
    assert metrics["rows_read"] < lookup.PAGE_ROWS


def expected_lookup_rows(folder):
    return [
        (*row, None if text is None else clean_wikitext(text))
        for *row, text in collect_rows(run_sql(folder, REQUESTED_PAGES))
    ]


def test_requests_are_processed_exactly_once_after_crash(
    spark, data_dir, own_dir, out_dir, monkeypatch, limit_buckets
):
    limit_buckets(20_000)
    run_stream = partial(pages.lookup_page_stream, spark, own_dir, out_dir)
    assert_rows_equal(
        run_with_injected_crash(
            run_stream, data_dir, own_dir, "api_replies", monkeypatch
        ),
        expected_lookup_rows(data_dir),
    )


@pytest.mark.parametrize("limit", [10**9, 0], ids=["broadcast", "shuffled"])
def test_page_lookup_handles_edge_case_requests(
    spark, own_dir, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    texts = {
        "Big cat": "'''Purrs''' {{loudly}}",
        "Talk:Cat": "#REDIRECT [[Big_cat#Sounds]]",
        "Cat": "#redirect [[Talk:Cat]]",
        "Loop": "#REDIRECT [[Loop]]",
        "Lost": "#REDIRECT [[Nowhere]]",
        "Null": None,
        "": "",
    }
    requested_titles = [*texts, "big cat", "Big_cat", "Nowhere", *["Cat"] * 50]
    requests = [
        (request_id, at(0), "query", title, None)
        for request_id, title in enumerate(requested_titles)
    ]
    add_rows(
        own_dir,
        wiki_pages=[
            (page_id, title, at(0), texts[title]) for page_id, title in enumerate(texts)
        ],
        api_replies=[*requests, (-1, at(0), "opensearch", "Cat", None)],
    )
    result_df = pages.lookup_page_stream(spark, own_dir)
    assert_rows_equal(result_df, expected_lookup_rows(own_dir))
    assert (2, "Cat", "resolved", "Big cat", 2, "Purrs ") in collect_rows(result_df)


def test_page_store_ingests_new_files_and_rebuilds_after_file_deletion(
    spark, own_dir, out_dir, monkeypatch, capsys
):
    def build_store():
        return PageStore.of(read_table(spark, own_dir, "wiki_pages"), out_dir)

    def get_status(title):
        return pages.look_up_title(spark, out_dir, title).first()["status"]

    with pytest.raises(NoPageStore):
        get_status("Cat")
    dog_pages = [(i, f"Dog {i}", at(0), None) for i in range(10, 20)]
    add_rows(own_dir, wiki_pages=[(1, "Cat", at(0), "#REDIRECT [[Dog]]"), *dog_pages])
    build_store()
    with monkeypatch.context() as patch:
        patch.setattr(redirects, "jump_to_ends", None)
        assert build_store().n_versions() == 1
        add_rows(own_dir, days_old=30, wiki_pages=[(2, "Dog", at(0), "''Barks''")])
        with pytest.raises(TypeError):
            build_store()
    assert get_status("Cat") == "missing"

    store = build_store()
    cli.main(["look-up", out_dir, "Cat"])
    assert '"Barks"' in capsys.readouterr().out and store.n_versions() == 2
    assert (
        spark.read.parquet(f"{store.edition}/pages", recursiveFileLookup=True).count()
        == 12
    )
    titles_df = store.titles_for(make_sized_df(spark, [("dog",)], "topic string"))
    assert_rows_equal(
        titles_df, [("dog", "Dog"), *(("dog", title) for _, title, *_ in dog_pages[:9])]
    )

    Path(own_dir, "wiki_pages.parquet", "part-1.parquet").unlink()
    assert build_store().edition != store.edition and get_status("Cat") == "missing"


def test_fetched_pages_are_stored_after_crash(
    spark, data_dir, own_dir, out_dir, monkeypatch
):
    run_stream = partial(pages.refresh_pages_stream, spark, own_dir, out_dir)
    listing_df = run_with_injected_crash(
        run_stream, data_dir, own_dir, "api_replies", monkeypatch
    )
    assert_matches_sql(listing_df, data_dir, REFRESHED_LISTING)


def test_fetched_pages_update_redirect_chains_unless_stale(spark, own_dir, out_dir):
    def redirect_to(title):
        return f"#REDIRECT [[{title}]]"

    stored_texts = {
        "A": redirect_to("B"),
        "B": redirect_to("C"),
        "Loop": redirect_to("Back"),
        "Back": redirect_to("Loop"),
        "Kept": "stored",
    }
    add_rows(
        own_dir,
        wiki_pages=[
            (page_id, title, at(5), stored_texts[title])
            for page_id, title in enumerate(stored_texts)
        ],
    )
    add_rows(
        own_dir,
        api_replies=[page(9, "C", "late"), page(5, "Kept", "as old as the stored")],
    )
    add_rows(
        own_dir,
        api_replies=[page(8, "C", redirect_to("A")), page(7, "Back", redirect_to("A"))],
    )
    listing_df = pages.refresh_pages_stream(
        spark, own_dir, out_dir, pace=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(listing_df, own_dir, REFRESHED_LISTING)
    result_df = pages.look_up_title(spark, f"{out_dir}/store", "Loop")
    assert_rows_equal(result_df, [("Loop", "resolved", "C", 4, "late")])


def test_single_title_read_cost_stays_bounded_as_store_grows(
    spark, tmp_path, limit_buckets
):
    # Reads are bounded by bucket size, so even the small store must fill several buckets.
    limit_buckets(100_000)
    lookup_metrics = []
    batch_metrics = []
    insert_metrics = []
    for size in (2_000, 20_000):
        tables_dir, output_dir = (
            str(tmp_path / f"{name}{size}") for name in ("tables", "out")
        )
        spark.range(size).selectExpr(
            "id page_id",
            "translate(string(id + 100000), '0123456789', 'abcdefghij') title",
            "timestamp_ntz '2024-03-04' stored_at",
            "array_join(transform(sequence(1, 6), it -> md5(concat(id, ':', it))), ' ') wikitext",
        ).write.parquet(f"{tables_dir}/wiki_pages.parquet")
        add_rows(tables_dir, word_lexicon=[], title_memo=[], service_requests=[])
        knowledge.knowledge_post_stream(spark, tables_dir, output_dir)

        with metered(spark) as metrics:
            assert (
                pages.look_up_title(spark, f"{output_dir}/store", "baabcd").first()[
                    "hops"
                ]
                == 0
            )
        lookup_metrics.append(metrics)
        sink = FactPostSink(spark, output_dir, None, 0)
        generator = knowledge.FactPostGenerator(
            spark, tables_dir, output_dir, f"{output_dir}/store", sink, "keywords"
        )
        add_rows(
            tables_dir,
            service_requests=[(1, at(0), "POST", "/addtopic", None, "baabcd")],
        )
        with metered(spark) as metrics:
            generator.process(read_table(spark, tables_dir, "service_requests"), 1)
        batch_metrics.append(metrics)
        assert collect_rows(sink.landed().select("title")) == [("baabcd",)]

        redirect_columns = "'New' title, localtimestamp() stored_at, 1L fetch_id, '#REDIRECT [[baabcd]]'"
        with metered(spark) as metrics:
            generator.store.add(spark.sql(f"SELECT {redirect_columns} wikitext"))
        insert_metrics.append(metrics)
    assert (
        pages.look_up_title(spark, f"{output_dir}/store", "New").first()["final_title"]
        == "baabcd"
    )
    for small, large in (lookup_metrics, batch_metrics, insert_metrics):
        assert large["rows_read"] < 1.5 * small["rows_read"]
        assert large["bytes_read"] < 2 * small["bytes_read"]
    assert (
        pq.read_table(f"{tables_dir}/wiki_pages.parquet").nbytes
        > 10 * large["bytes_read"]
    )


def reference_chain_ends(targets):
    def resolve_chain(title):
        visited = {}
        while title not in visited:
            if targets.get(title) is None:
                return "ready" if title in targets else "waiting", title, len(visited)
            visited[title] = len(visited)
            title = targets[title]
        return "cycle", min(list(visited)[visited[title] :]), None

    return {title: resolve_chain(title) for title in targets}


def add_links(spark, chains, links, version):
    updated_df = chains.add(
        make_sized_df(spark, links.items(), "title string, target string"), version
    )
    return {title for (title,) in collect_rows(updated_df.select("title"))}


def read_chain_ends(chains):
    rows = collect_rows(chains.by_title.read().select("title", "status", "end", "hops"))
    return {row[0]: row[1:] for row in rows}


def test_chain_ends_match_reference_across_upserts(spark, out_dir):
    rng = random.Random(3)
    titles = [f"T{i}" for i in range(400)]
    chains, targets, previous_ends = RedirectChainTable(spark, out_dir), {}, {}
    for version in range(5):
        # Links stay within groups of ten titles, which produces many small trees and cycles.
        links = {
            titles[i]: rng.choice([None, None, *titles[i // 10 * 10 :][:10]])
            for i in rng.sample(range(400), 150)
        }
        links |= {"far:T0": titles[version]} if version in (2, 3) else {}
        updated_titles = add_links(spark, chains, links, version)
        targets = targets | links
        ends = reference_chain_ends(targets)
        assert read_chain_ends(chains) == ends
        assert updated_titles >= {
            title
            for title in ends
            if ends[title] != previous_ends.get(title) or ends[title][1] in links
        }
        previous_ends = ends
    assert {status for status, *_ in ends.values()} == {"ready", "waiting", "cycle"}


def test_redirect_update_skips_direct_links_to_hot_article_and_unrelated_cycles(
    spark, tmp_path
):
    changes = {"Alias 7": "Other", "Back 7": None}
    rows_read = []
    for size in (2_000, 20_000):
        targets = {"Hub": None, "Other": None, "Far": "Alias 7", "Tail": "There 7"}
        for i in range(size):
            targets |= {f"Alias {i}": "Hub", f"Back {i}": f"There {i}"}
            targets[f"There {i}"] = f"Back {i}"
        chains = RedirectChainTable(spark, f"{tmp_path}/{size}")
        add_links(spark, chains, targets, 0)
        with metered(spark) as metrics:
            updated_titles = add_links(spark, chains, changes, 1)
        assert updated_titles == {*changes, "Far", "There 7", "Tail"}
        assert read_chain_ends(chains) == reference_chain_ends(targets | changes)
        rows_read.append(metrics["rows_read"])
    assert rows_read[1] < 1.5 * rows_read[0]


def test_job_count_grows_logarithmically_with_redirect_chain_length(spark, tmp_path):
    job_counts = {}
    for length in (30, 1000):
        chains = RedirectChainTable(spark, f"{tmp_path}/{length}")
        links = [(str(i), str(i + 1)) for i in range(length)]
        third = length // 3
        batches = [
            links[:third],
            links[-third:],
            links[third:-third],
            [(str(length), None)],
        ]
        for version, batch in enumerate(batches):
            with metered(spark) as metrics:
                add_links(spark, chains, dict(batch), version)
            job_counts.setdefault(length, []).append(metrics["jobs"])
        expected = {
            str(i): ("ready", str(length), length - i) for i in range(length + 1)
        }
        assert read_chain_ends(chains) == expected
    assert sum(job_counts[1000]) < 1.5 * sum(job_counts[30])
    # Every redirect already has the final article as its chain end, so adding it takes one step.
    assert job_counts[1000][-1] <= job_counts[30][-1] + 5
