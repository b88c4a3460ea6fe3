"""Helpers for building test tables and comparing results."""

import json
import math
import os
import time
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.plain_clustering import unit
from topicloom.sources.tables import SCHEMAS


def at(hours):
    """Return the timestamp ``hours`` after midnight on a fixed base date."""
    return datetime(2024, 3, 4) + timedelta(hours=hours)


def add_rows(folder, days_old=0, **tables):
    """Append one Parquet file to each named table, backdating its mtime by ``days_old`` days."""
    for table_name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        path = Path(folder, f"{table_name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        part_no = len(list(path.iterdir()))
        pq.write_table(table, path / f"part-{part_no}.parquet")
        # Streaming sources process files in modification-time order, so mtimes must be distinct.
        mtime = time.time() + part_no - days_old * 86_400
        os.utime(path / f"part-{part_no}.parquet", (mtime, mtime))


def make_post_rows(texts):
    """Build ``posts`` rows from the given texts, with IDs starting at 1."""
    return [
        (post_id, None, at(0), at(0), text)
        for post_id, text in enumerate(texts, start=1)
    ]


def make_post_line_rows(lines, file_name="feed", hours=0):
    """Build ``post_lines`` rows from the given lines."""
    return [(file_name, offset, at(hours), line) for offset, line in enumerate(lines)]


def make_vector_df(spark, vectors):
    """Build a DataFrame of keys and L2-normalized sparse vectors from a dict of vectors."""
    rows = [
        (key, sorted(vector), [weight for _, weight in sorted(unit(vector).items())])
        for key, vector in vectors.items()
    ]
    return spark.createDataFrame(
        rows, "key long, term_ids array<long>, weights array<double>"
    )


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_stored_rows(folder, table_name, *columns):
    """Read the rows of an input table without Spark."""
    return collect_rows(
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns) or None)
    )


def read_lines_by_file(folder):
    """Return the lines of each part file under a directory."""
    files = sorted(Path(folder).rglob("part-*"))
    return [path.read_bytes().decode().split("\n")[:-1] for path in files]


def run_sql(folder, sql):
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-9)
    return one == other


def assert_rows_equal(actual, expected):
    """Assert that rows are equal, ignoring order. Floats may differ in the ninth decimal place."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, folder, sql):
    expected = run_sql(folder, sql)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_rows(expected))


def apply_column_function(spark, column_fn, texts):
    """Apply a column function to each text and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    results = dict(
        collect_rows(
            df.repartition(4).select("text", column_fn(df["text"]).alias("to"))
        )
    )
    return [results[text] for text in texts]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def metered(spark):
    """Collect ``jobs``, ``rows_read``, ``bytes_read`` and ``rows_shuffled`` metrics for a block.

    Shuffle write size is reported as ``bytes_shuffled``.
    The metrics come from an event log scoped to the block and are only populated after it exits.
    """
    metrics = Counter()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for conf_key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(conf_key, "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            metrics["jobs"] += event["Event"] == "SparkListenerJobStart"
            if task_metrics := event.get("Task Metrics"):
                metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["bytes_read"] += task_metrics["Input Metrics"]["Bytes Read"]
                metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]


def name_of(value):
    """Return a short test ID: the name of a function, or an empty string for its paired SQL."""
    return getattr(value, "__name__", "")
