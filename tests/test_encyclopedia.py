import json
from functools import partial

import pytest

from tests.plain_knowledge import fact_texts
from tests.plain_text import KeywordExtractor
from tests.support import (
    add_rows,
    apply_column_function,
    assert_matches_sql,
    assert_rows_equal,
    at,
    name_of,
    collect_rows,
    run_sql,
    read_stored_rows,
)
from topicloom.functions.titles import normalize_title
from topicloom.plans import encyclopedia, encyclopedia_sql, ingestion


def make_page_rows(texts_by_title):
    return [
        (page_id, title, at(5), text)
        for page_id, (title, text) in enumerate(texts_by_title.items())
    ]


def make_reply_rows(action, replies):
    return [
        (reply_id, at(9), action, "asked", reply)
        for reply_id, reply in enumerate(replies)
    ]


def make_page_reply(title, text):
    page = {"pageid": 1, "title": title, "revisions": [{"*": text}]}
    return json.dumps({"query": {"pages": {"1": page}}})


@pytest.mark.parametrize(
    "job, sql",
    [
        (encyclopedia.find_title_in_text, encyclopedia_sql.TITLE_POSITIONS),
        (encyclopedia.normalize_titles, encyclopedia_sql.NORMAL_TITLES),
        (encyclopedia.resolve_redirects, encyclopedia_sql.RESOLVED_REDIRECTS),
        (encyclopedia.redirect_faults, encyclopedia_sql.REDIRECT_FAULTS),
        (encyclopedia.search_topic_titles, encyclopedia_sql.TOPIC_TITLES),
        (encyclopedia.extract_api_pages, encyclopedia_sql.FETCHED_PAGES),
        (encyclopedia.refresh_page_store, encyclopedia_sql.REFRESHED_PAGES),
        (encyclopedia.pending_page_fetches, encyclopedia_sql.PENDING_FETCHES),
        (encyclopedia.pending_topic_searches, encyclopedia_sql.PENDING_SEARCHES),
    ],
    ids=name_of,
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_redirect_resolution_handles_long_chains_cycles_and_missing_targets(
    spark, own_dir
):
    pages = {f"Step {n}": f"see #redirect [[Step_{n + 1}#Top]]" for n in range(70)}
    pages |= {f"Ring {n}": f"#REDIRECT [[Ring {(n + 1) % 5}]]" for n in range(6)}
    pages |= {f"Lost {n}": f"#REDIRECT [[Lost {n + 1}]]" for n in range(3)}
    pages |= {
        "Step 70": None,
        "Self": "#REDIRECT [[Self]]",
        "Prose": "#REDIRECT [[Self\n]]",
    }
    add_rows(own_dir, wiki_pages=make_page_rows(pages))
    resolved = encyclopedia.resolve_redirects(spark, own_dir)
    assert_matches_sql(resolved, own_dir, encyclopedia_sql.RESOLVED_REDIRECTS)
    assert_rows_equal(
        resolved.filter("page_id = 0"),
        [(0, "resolved", list(pages).index("Step 70"), 70)],
    )
    status_counts = resolved.groupBy("status").count()
    assert_rows_equal(status_counts, [("resolved", 72), ("cycle", 7), ("missing", 3)])


@pytest.mark.parametrize("limit", [10**9, 0], ids=["broadcast", "shuffled"])
def test_cycle_is_identified_by_min_member_title_excluding_inbound_chains(
    spark, own_dir, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    targets = {f"Ring {n}": f"Ring {(n + 1) % 5}" for n in range(5)}
    targets |= {f"Approach {n}": f"Approach {n + 1}" for n in range(9)} | {
        "Approach 9": "Ring 3"
    }
    targets |= {
        "Self": "Self",
        "Lost": "Gone",
        "Also lost": "Lost",
        "Blank": "#Top",
        "Fine": "End",
    }
    pages = {title: f"#REDIRECT [[{target}]]" for title, target in targets.items()}
    add_rows(own_dir, wiki_pages=make_page_rows({**pages, "End": None}))
    errors_df = encyclopedia.redirect_faults(spark, own_dir)
    assert_matches_sql(errors_df, own_dir, encyclopedia_sql.REDIRECT_FAULTS)
    assert_rows_equal(
        errors_df,
        [
            ("cycle", "Ring 0", 15, "Approach 0"),
            ("cycle", "Self", 1, "Self"),
            ("missing", "Gone", 2, "Also lost"),
            ("missing", "", 1, "Blank"),
        ],
    )


def test_normalizes_titles(spark):
    cases = {
        " _éCOLE__de\tVie_": "École de vie",
        "3001:   The_End": "3001: The End",
        "ODD:": "Odd:",
        "category:  bIRTHS": "Category:Births",
        "": "",
    }
    normalize = partial(normalize_title, namespaces=["Category"])
    assert apply_column_function(spark, normalize, list(cases)) == list(cases.values())


def test_page_extraction_handles_malformed_and_unusual_replies(spark, own_dir):
    # Synthetic test data: malformed or unusual API replies.
    two_pages_json = (
        '{"9": {"pageid": 9, "title": "A", "revisions": [7, {"*": ""}]}, "1": 0}'
    )
    wrong_types_json = (
        '{"1": {"pageid": "1", "title": 2, "revisions": [{"*": "a", "*": "b"}]}}'
    )
    cases = {
        two_pages_json: ("ok", 9, "A", ""),
        wrong_types_json: ("ok", None, None, "b"),
        '{"1": {"title": "A", "revisions": [{"*": "a"}, {"*": 5}]}}': (
            "no_page",
            None,
            None,
            None,
        ),
        '{"1": {"title": "A", "revisions": []}}': ("no_page", None, None, None),
        '[{"revisions": [{"*": "a"}]}]': ("no_page", None, None, None),
        "{}": ("no_page", None, None, None),
        "{}}} trailing": ("retry", None, None, None),
    }
    replies = {
        f'{{"query": {{"pages": {body}}}}}': result for body, result in cases.items()
    }
    replies |= {
        None: ("retry", None, None, None),
        "null": ("no_page", None, None, None),
    }
    replies[f"[{make_page_reply('A', 'a')}]"] = ("no_page", None, None, None)
    add_rows(own_dir, api_replies=make_reply_rows("query", replies))
    expected = [(reply_id, *result) for reply_id, result in enumerate(replies.values())]
    assert_rows_equal(encyclopedia.extract_api_pages(spark, own_dir), expected)


def test_pending_fetches_include_only_string_titles_from_valid_search_replies(
    spark, own_dir
):
    # Synthetic test data: malformed or unusual API replies.
    replies = [
        '["a", ["É *~", "É *~", 5, null, ["B"], "Known"]]',
        '[{"a": 1, "a": 2}, ["É *~"], ["C"]]',
        '["a", "[\\"D\\"]"]',
        '["a", ["E"]] trailing',
        '{"1": ["F"]}',
    ]
    add_rows(
        own_dir,
        api_replies=make_reply_rows("opensearch", replies),
        title_memo=[("Known", "x")],
    )
    pending = encyclopedia.pending_page_fetches(spark, own_dir)
    assert_rows_equal(pending, [("É *~", 2, "titles=%C3%89+%2A%7E")])


def test_page_store_refresh_is_idempotent(spark, own_dir, out_dir):
    fetches = [("Null", "text"), ("Same", "same"), ("New", "first"), ("New", "second")]
    stale_reply = (9, at(5), "query", "asked", make_page_reply("Fresh", "stale"))
    add_rows(
        own_dir,
        wiki_pages=make_page_rows({"Null": None, "Same": "same", "Fresh": "fresh"}),
        api_replies=[
            *make_reply_rows("query", [make_page_reply(*fetch) for fetch in fetches]),
            stale_reply,
        ],
    )
    expected = [
        ("Null", "updated", "text"),
        ("Same", "kept", "same"),
        ("Fresh", "kept", "fresh"),
        ("New", "inserted", "second"),
    ]
    for _ in range(2):
        assert_rows_equal(
            encyclopedia.refresh_page_store(spark, own_dir, out_dir), expected
        )


@pytest.mark.parametrize(
    "job, summary",
    [
        (encyclopedia.generate_page_posts, KeywordExtractor.top),
        (encyclopedia.generate_phrase_posts, KeywordExtractor.phrases_then_top),
    ],
    ids=name_of,
)
def test_fact_posts_summarize_pages_and_can_be_ingested(
    spark, data_dir, out_dir, job, summary
):
    posts = collect_rows(job(spark, data_dir, out_dir))
    assert_rows_equal(
        [(title, text) for title, _, text in posts],
        fact_texts(data_dir, summary).items(),
    )
    assert len({post_id for _, post_id, _ in posts if post_id < 0}) == len(posts)
    ingested_df = ingestion.convert_folder(
        spark, f"{out_dir}/lines", f"{out_dir}/landed"
    )
    assert_rows_equal(ingested_df, [post[1:] for post in posts])


def test_title_memo_upsert_inserts_each_resolved_title_once(spark, data_dir, out_dir):
    texts = fact_texts(data_dir)
    pending = {
        row[0]
        for row in collect_rows(run_sql(data_dir, encyclopedia_sql.PENDING_FETCHES))
    }
    expected = [(*row, False) for row in read_stored_rows(data_dir, "title_memo")]
    expected += [(title, texts[title], True) for title in pending & set(texts)]
    for _ in range(2):
        assert_rows_equal(
            encyclopedia.upsert_title_memo(spark, data_dir, out_dir), expected
        )
