"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from webentities.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a large UTC offset so that jobs that depend on the session time zone fail their tests.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("webentities-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the directory of a generated dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory of small edge-case tables with nulls, duplicates and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the generated and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def unmerged(spark):
    """Create a session with AQE partition coalescing disabled, to mimic shuffles of large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session
