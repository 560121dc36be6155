"""Shared fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from gridloom import session_builder
from tests.support import odd_tables
from tests.support.dataset import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a large, fractional-hour UTC offset to catch time zone dependence."""
    session = (
        session_builder("gridloom tests")
        .master(os.environ.get("TEST_SPARK_MASTER", "local[*]"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Dataset:
    """Build a small dataset of edge-case rows."""
    return Dataset(odd_tables.build(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """Load the sample dataset from TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["odd", "sample"])
def data(request) -> Dataset:
    """Parametrise a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)
