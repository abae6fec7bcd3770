"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cinelake.session import build_session

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cinelake-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for a single test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure, monkeypatch):
    """Simulate large-scale execution by keeping small inputs in many partitions and disabling automatic broadcasts."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("cinelake.operators.graph.LINKS_PER_TASK", 20)


@pytest.fixture
def stored_files(monkeypatch, tmp_path):
    """Return a function that reads the Parquet metadata of a test's intermediate results, optionally by prefix."""
    monkeypatch.setattr(
        "cinelake.workspace.shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return lambda prefix="": [
        pq.read_metadata(file) for file in tmp_path.glob(f"shared/{prefix}*/*.parquet")
    ]
