from pathlib import Path

import pytest

from tests.support import (
    add_rows,
    make_post_rows,
    assert_matches_sql,
    assert_rows_equal,
    name_of,
)
from topicloom.plans import exchange, exchange_sql


def read_file_header(folder):
    return next(Path(folder).glob("part-*")).read_bytes()[:100]


@pytest.mark.parametrize(
    "job, sql",
    [
        (exchange.exchange_post_sequence_files, exchange_sql.POST_RECORDS),
        (exchange.import_sequence_file_model, exchange_sql.IMPORTED_VOCABULARY),
    ],
    ids=name_of,
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_edge_case_texts_round_trip_unchanged(spark, own_dir):
    texts = ["", "tab\tand\r\nbreak\0", "😀", "long " * 50_000]
    add_rows(own_dir, posts=make_post_rows([*texts, None]))
    expected = [(str(post_id), text) for post_id, text in enumerate(texts, start=1)]
    records = exchange.exchange_post_sequence_files(spark, own_dir)
    assert_rows_equal(records, expected)
    assert "PythonRDD" not in records._jdf.queryExecution().toRdd().toDebugString()


def test_vocabulary_files_use_writable_types_expected_by_external_tools(
    spark, own_dir, out_dir
):
    add_rows(
        own_dir,
        model_terms=[(1, "a", 0), (1, "b", 1), (1, "wide", 2**31), (2, "a", 0)],
        model_freqs=[(1, 0, 3), (1, 1, 2**40), (1, 7, 5), (3, 0, 1)],
    )
    imported = exchange.import_sequence_file_model(spark, own_dir, out_dir)
    assert_rows_equal(imported, [(1, "a", 0, 3), (1, "b", 1, 2**40), (2, "a", 0, None)])
    header = read_file_header(f"{out_dir}/sequence_files/generation=1/frequencies")
    assert header.startswith(b"SEQ")
    assert header.index(b"IntWritable") < header.index(b"LongWritable")
