"""Shared fixtures for the Spark session and source data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from seqledger.session import build_local_session
from tests.odd_rows import write_edge_case_sources
from tests.site import WarehouseHarness

# Use a time zone with daylight saving to verify that no result depends on the session time zone.
SPARK_CONF = {
    "spark.sql.session.timeZone": "Australia/Melbourne",
    "spark.sql.shuffle.partitions": "4",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_local_session(8, SPARK_CONF)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample extracts",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest extract plus synthetic edge cases: nulls, ties and unusual strings."""
    return write_edge_case_sources(
        tmp_path_factory.mktemp("odd"), data_dir / "sf0.001", seed=1
    )


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> WarehouseHarness:
    """Return a harness with an empty warehouse and empty sources for the test to populate."""
    return WarehouseHarness(spark, tmp_path)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
