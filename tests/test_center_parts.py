import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain_clustering as plain
from tests.support import (
    make_post_line_rows,
    assert_rows_equal,
    at,
    get_physical_plan,
    collect_rows,
    make_vector_df,
)
from tests.test_nearest import CENTERS, VECTORS, make_centers
from topicloom.operators import center_parts, nearest
from topicloom.operators.vectors import explode_vectors
from topicloom.sources import files
from topicloom.workspace import get_shared_dir

SEED_VECTORS = {key: VECTORS[key] for key in range(20)}


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    """Lower the size limits so that the small test centers are split into several parts."""
    monkeypatch.setattr(nearest, "FEW_ENTRIES", 150)
    monkeypatch.setattr(center_parts, "PART_ENTRIES", 300)
    monkeypatch.setattr(center_parts, "LOOKUPS_AT_ONCE", 50)


def seed_entries(spark):
    return explode_vectors(
        make_vector_df(spark, SEED_VECTORS), F.col("key").alias("cluster_id")
    )


@pytest.fixture
def collected(monkeypatch):
    """Record the entry count of each set of centers collected to the driver."""
    sizes, original = [], nearest._as_arrays

    def collect_and_record_size(entries):
        arrays = original(entries)
        sizes.append(len(arrays[0]))
        return arrays

    monkeypatch.setattr(nearest, "_as_arrays", collect_and_record_size)
    return sizes


def test_search_over_large_centers_is_exact_and_does_not_shuffle(
    spark, limit_broadcasts, collected
):
    limit_broadcasts(8_000)
    centers = make_centers(spark, CENTERS)
    vectors_df = make_vector_df(spark, VECTORS | {301: {}})
    actual = centers.nearest(vectors_df, ["key"])
    expected = plain.assign(VECTORS, CENTERS)
    assert_rows_equal(
        actual,
        [
            *((key, *assignment) for key, assignment in expected.items()),
            (301, None, None),
        ],
    )
    assert "Exchange" not in get_physical_plan(actual)

    sums = Counter()
    for key, vector in VECTORS.items():
        for term, weight in [*plain.unit(vector).items(), (None, 1.0)]:
            sums[expected[key][0], term] += weight
    assert_rows_equal(
        centers.member_sums(vectors_df, ["key"]),
        [(*group, sums[group]) for group in sums],
    )
    assert not collected


def test_approximate_search_matches_broadcast_result(spark, limit_broadcasts):
    vectors_df = make_vector_df(spark, VECTORS)
    expected = collect_rows(
        make_centers(spark, CENTERS).nearest(vectors_df, ["key"], tolerance=0.05)
    )
    limit_broadcasts(8_000)
    assert_rows_equal(
        make_centers(spark, CENTERS).nearest(vectors_df, ["key"], tolerance=0.05),
        expected,
    )


def generate_texts(count):
    """Generate synthetic texts from a small vocabulary."""
    rng = random.Random(3)
    return [" ".join(f"w{rng.randrange(200)}" for _ in range(6)) for _ in range(count)]


def generate_post_lines(count):
    posts = (
        {"id": post_id, "text": text}
        for post_id, text in enumerate(generate_texts(count))
    )
    return make_post_line_rows(map(json.dumps, posts))


def list_scratch_folders(spark):
    names = files.list_names(spark, f"{get_shared_dir(spark)}/topicloom")
    return {name for name in names if name.startswith("scratch")}


def generate_requests(count):
    bodies = (json.dumps({"id": 1, "tweet": text}) for text in generate_texts(count))
    return [
        (request_id, at(0), "POST", "/cluster_tweet", None, body)
        for request_id, body in enumerate(bodies)
    ]
