import json

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, collect_rows
from topicloom import cli
from topicloom.plans import encyclopedia_sql


def test_published_model_reproduces_training_assignments(spark, tmp_path):
    texts = [
        "Cats purr",
        "cats purr softly",
        "dogs bark softly",
        "dogs bark",
        "cats bark",
        "?",
    ]
    lines = [
        json.dumps({"id": post_id, "text": text}) for post_id, text in enumerate(texts)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "feed.json").write_text("\n".join(lines))
    landing_dir, registry_dir, output_dir = (
        str(tmp_path / name) for name in ("in", "registry", "out")
    )
    cli.main(["retrain", landing_dir, registry_dir, "--clusters", "2"])
    cli.main(["classify", landing_dir, registry_dir, output_dir])
    expected = spark.read.parquet(f"{registry_dir}/slot-2/assignments").drop("n_terms")
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/assignments").drop("status"),
        collect_rows(expected),
    )
    cli.main(["describe", registry_dir, output_dir])
    assert_rows_equal(
        spark.read.json(f"{output_dir}/descriptions").select("id"), [(0,), (1,)]
    )


def test_runs_table_job_by_name(spark, data_dir, out_dir):
    cli.main(["run", "normalize_titles", data_dir, out_dir])
    result = spark.read.parquet(f"{out_dir}/result-1")
    assert_matches_sql(result, data_dir, encyclopedia_sql.NORMAL_TITLES)


def test_file_size_parses_units_and_enforces_minimum():
    assert [cli.file_size(text) for text in ("204800", "200k", "2M")] == [
        204800,
        204800,
        2**21,
    ]
    with pytest.raises(SystemExit):
        cli.main(["extract", "in", "out", "--file-size", "199K"])
