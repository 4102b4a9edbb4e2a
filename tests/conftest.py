"""Shared test fixtures: a local Spark session and the sample data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_extract
from tests.support import setting
from wardmetrics.operators import hot_keys


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone that observes DST. Results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_extract(output_dir)
    return str(output_dir)


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that even small inputs span multiple partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def skewed(many_slices: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling plans."""
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 20)
    monkeypatch.setattr(hot_keys, "ALWAYS_HOT_ROWS", 20)
    monkeypatch.setattr(hot_keys, "SALTS", 4)
