"""Fixtures for the shared Spark session and input data directories."""

import logging
import os

import pytest

from orderloom.operators import joins, skew
from orderloom.session import build_session, local_settings
from tests.helpers import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **local_settings(cores=8),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Tests run many tiny jobs that finish too quickly to benefit from the JVM's optimizing JIT compiler.
    settings["spark.driver.extraJavaOptions"] += " -XX:TieredStopAtLevel=1"
    session = build_session(settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure, monkeypatch):
    """Disable partition coalescing and lower the hot key threshold to simulate a large dataset."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "orderloom")
    return caplog


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the large, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
