import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_rows,
    apply_column_function,
    make_post_line_rows,
    assert_matches_sql,
    assert_rows_equal,
    at,
    name_of,
    get_physical_plan,
    collect_rows,
    run_sql,
    read_stored_rows,
)
from topicloom.functions.strict_json import could_exceed_limits
from topicloom.functions.titles import negative_id
from topicloom.operators.posts import filter_valid_posts, parse_posts
from topicloom.plans import ingestion, ingestion_sql
from topicloom.sources.tables import read_table

# Synthetic test data: lines covering every rejection reason that conversion reports.
EXPECTED_PARSE_RESULTS = {
    ' {"id": 9223372036854775807, "text": ""} ': (None, 2**63 - 1, ""),
    '{"id": -0, "text": "a", "text": "b\\n\\ud800"}': (None, 0, "b\n?"),
    '{"user": {"id": 1, "id": 2}, "id": "x", "id": 3, "text": "c"}': (None, 3, "c"),
    "": ("malformed", None, None),
    "{ 'id' : '1' , 'text' : 'x'}": ("malformed", None, None),
    '{"id": 1,, "text": "a"}': ("malformed", None, None),
    '{"id": 1, "text": "a",}': ("malformed", None, None),
    '{"id": 1, "text": "a", "n": NaN}': ("malformed", None, None),
    '{"id": 1, "text": "a"}{"id": 2, "text": "b"}': ("malformed", None, None),
    '{"id": 1, "text": "a"}, 5]': ("malformed", None, None),
    '[{"id": 1, "text": "a"}]': ("not_object", None, None),
    "null": ("not_object", None, None),
    '{"id": 1, "Text": "a", "post": {"text": "a"}}': ("no_text", None, None),
    '{"text": "a", "text": null}': ("null_text", None, None),
    '{"id": 1, "text": 5}': ("bad_text", None, None),
    '{"id": 1, "text": {"a": 1, "a": 2}}': ("bad_text", None, None),
    '{"id": null, "text": "a"}': ("no_id", None, None),
    '{"id": "7", "text": "a"}': ("bad_id", None, None),
    '{"id": 7.0, "text": "a"}': ("bad_id", None, None),
    '{"id": 1e3, "text": "a"}': ("bad_id", None, None),
    '{"id": 9223372036854775808, "text": "a"}': ("bad_id", None, None),
}


def line(post_id, text):
    return json.dumps({"id": post_id, "text": text})


def reference_parse_result(raw_line):
    try:
        post = json.loads(raw_line)
    except ValueError:
        return "malformed", None, None
    if not isinstance(post, dict):
        return "not_object", None, None
    error_checks = {
        "no_text": "text" not in post,
        "null_text": post.get("text") is None,
        "bad_text": not isinstance(post.get("text"), str),
        "no_id": post.get("id") is None,
        "bad_id": type(post.get("id")) is not int,
    }
    reason = next((name for name, failed in error_checks.items() if failed), None)
    return (reason, None, None) if reason else (None, post["id"], post["text"])


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingestion.convert_posts, ingestion_sql.CONVERTED_POSTS),
        (ingestion.quarantine_post_lines, ingestion_sql.QUARANTINED_LINES),
        (ingestion.landing_file_report, ingestion_sql.LANDING_FILE_REPORT),
        (ingestion.merge_landing_into_posts, ingestion_sql.MERGED_POSTS),
        (ingestion.recover_generated_lines, ingestion_sql.RECOVERED_LINES),
    ],
    ids=name_of,
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_invalid_lines_report_expected_rejection_reason(spark):
    lines = spark.createDataFrame(
        [(text,) for text in EXPECTED_PARSE_RESULTS], "raw_line string"
    )
    assert_rows_equal(
        parse_posts(lines),
        [(text, *expected) for text, expected in EXPECTED_PARSE_RESULTS.items()],
    )


def test_fuzzed_lines_match_strict_reference_parser(spark):
    # Synthetic test data: a valid line with a few characters replaced at random.
    rng = random.Random(3)
    valid_line = '{"id": 12, "a": [1, {"text": null}], "text": "x\\n"}'
    fuzzed_lines = set()
    for _ in range(5000):
        start = rng.randrange(len(valid_line) + 1)
        replacement = rng.choice([*'{}[]",:\\ 0-.e\t', "", "null", '"id"', '"text"'])
        fuzzed_lines.add(
            valid_line[:start]
            + replacement
            + valid_line[start + rng.choice([0, 1, 2, 5, 9]) :]
        )
    lines = spark.createDataFrame([(text,) for text in fuzzed_lines], "raw_line string")
    assert_rows_equal(
        parse_posts(lines),
        [(text, *reference_parse_result(text)) for text in fuzzed_lines],
    )


def test_conversion_does_not_shuffle(spark, data_dir):
    posts = filter_valid_posts(parse_posts(read_table(spark, data_dir, "post_lines")))
    assert "Exchange" not in get_physical_plan(posts)


def test_deep_nesting_and_long_keys_are_not_treated_as_malformed(spark):
    def make_nested_field(depth, innermost):
        return '"a": ' + '[{"b": ' * depth + innermost + "}]" * depth

    # Synthetic test data: the first three have a syntax error inside the nested value or long key.
    extra_fields = [
        make_nested_field(600, "NaN"),
        make_nested_field(600, "[1,]"),
        f'"\\x{"k" * 51_000}": 1',
    ]
    extra_fields += [
        make_nested_field(550, '"]"'),
        make_nested_field(30_000, "9" * 5000),
        f'"{"k" * 51_000}" : 1',
    ]
    lines = [(f'{{"id": 7, {field}, "text": "kept"}}',) for field in extra_fields]
    parsed = parse_posts(spark.createDataFrame(lines, "raw_line string")).drop(
        "raw_line"
    )
    assert (
        collect_rows(parsed)
        == [("malformed", None, None)] * 3 + [(None, 7, "kept")] * 3
    )


def test_converts_folder_and_quarantines_invalid_lines(spark, tmp_path, out_dir):
    (tmp_path / "in" / "later").mkdir(parents=True)
    (tmp_path / "in" / "a.json").write_bytes(
        line(1, "é😀").encode() + b"\r\nnope\xff\n\n"
    )
    (tmp_path / "in" / "later" / "b.json").write_text(line(1, "again"))
    posts = ingestion.convert_folder(spark, str(tmp_path / "in"), out_dir)
    assert_rows_equal(posts, [(1, "é😀"), (1, "again")])
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert_rows_equal(
        quarantine.select(F.col("file_name").endswith("/a.json"), "raw_line", "reason"),
        [(True, "nope\ufffd", "malformed"), (True, "", "malformed")],
    )


def test_merge_is_idempotent(spark, own_dir, out_dir):
    add_rows(
        own_dir,
        posts=[
            (post_id, None, None, at(5), text)
            for post_id, text in [(1, "a"), (2, "b"), (3, None)]
        ],
        post_lines=make_post_line_rows(
            [line(1, "new"), line(3, ""), line(4, "d")], "late", hours=9
        )
        + make_post_line_rows([line(2, "stale")], "early", hours=1),
    )
    expected = [
        (1, "new", "updated"),
        (2, "b", "kept"),
        (3, "", "kept"),
        (4, "d", "inserted"),
    ]
    for _ in range(2):
        assert_rows_equal(
            ingestion.merge_landing_into_posts(spark, own_dir, out_dir), expected
        )


def test_corpus_contains_all_real_and_generated_posts(spark, data_dir, out_dir):
    corpus = ingestion.union_real_and_generated_posts(spark, data_dir, out_dir)
    real_posts_sql = f"""SELECT 'real', post_id::VARCHAR, post_id, max(text)
               FROM ({ingestion_sql.CONVERTED_POSTS}) GROUP BY post_id"""
    assert_rows_equal(
        corpus.filter("origin = 'real'"),
        collect_rows(run_sql(data_dir, real_posts_sql)),
    )
    generated_df = corpus.filter("origin = 'generated' AND post_id < 0")
    assert_rows_equal(
        generated_df.select("post_key", "text"),
        read_stored_rows(data_dir, "title_memo"),
    )
    ingested_df = ingestion.convert_folder(
        spark, f"{out_dir}/generated_lines", f"{out_dir}/again"
    )
    assert_rows_equal(ingested_df, collect_rows(generated_df.select("post_id", "text")))


def test_generated_id_is_reassigned_on_collision_with_real_id(spark, own_dir):
    [colliding_id] = apply_column_function(spark, negative_id, ["Title"])
    text = 'quotes " and \\ and\nbreaks é'
    add_rows(
        own_dir,
        post_lines=make_post_line_rows([line(colliding_id, "a")]),
        title_memo=[("Title", text)],
    )
    generated, real = sorted(
        collect_rows(ingestion.union_real_and_generated_posts(spark, own_dir))
    )
    assert real == ("real", str(colliding_id), colliding_id, "a")
    assert colliding_id != generated[2] < 0 and generated[3] == text


def test_recovered_lines_convert_with_unique_ids(spark, own_dir, out_dir):
    legacy_line = "{ 'id' : '1' , 'text' : 'it's \"so\"'}"
    add_rows(
        own_dir,
        post_lines=make_post_line_rows(
            [legacy_line, legacy_line, legacy_line + " ", line(1, "a")]
        ),
    )
    recovered = ingestion.recover_generated_lines(spark, own_dir, out_dir)
    assert_rows_equal(
        recovered, [("feed", offset, 1, 'it\'s "so"', 2) for offset in (0, 1)]
    )
    posts = dict(
        collect_rows(
            ingestion.convert_folder(spark, f"{out_dir}/recovered_lines", out_dir)
        )
    )
    assert list(posts.values()) == ['it\'s "so"'] * 2 and max(posts) < 0


def test_only_lines_that_could_exceed_parser_limits_are_reparsed(spark):
    typical_line = '{"id": 1, "tags": [{}, {}], "text": "%s"}' % ("word " * 1000)
    lines = [typical_line, "[{" * 201, '{"%s": 1}' % ("k" * 10_000)]
    assert apply_column_function(spark, could_exceed_limits, lines) == [
        False,
        True,
        True,
    ]
