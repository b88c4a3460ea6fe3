"""Pytest fixtures for a local Spark session, the shared dataset and per-test tables."""

import os

import pytest

from topicloom.session import build_session
from topicloom.sources.lookup import BUCKET_BYTES_CONF_KEY
from topicloom.workspace import BROADCAST_BYTES_CONF_KEY

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="the subfolder of TEST_DATA_DIR to use"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def own_dir(tmp_path):
    """Return a temporary directory path for tables written by the test."""
    return str(tmp_path / "tables")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def limit_broadcasts(spark):
    """Yield a setter for the broadcast threshold, to run large-data code paths on small inputs."""
    yield lambda n_bytes: spark.conf.set(BROADCAST_BYTES_CONF_KEY, str(n_bytes))
    spark.conf.unset(BROADCAST_BYTES_CONF_KEY)


@pytest.fixture
def limit_buckets(spark):
    """Yield a setter for the lookup table bucket size, to split small tables into many buckets."""
    yield lambda n_bytes: spark.conf.set(BUCKET_BYTES_CONF_KEY, str(n_bytes))
    spark.conf.unset(BUCKET_BYTES_CONF_KEY)
