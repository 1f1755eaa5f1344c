"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from cardwright.plans.ordered import SLICE_ROWS_SETTING
from cardwright.session import build_session
from cardwright.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, as on a cluster, so that tests can inject task failures.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session with a low hot-key threshold, so a few dozen rows per key trigger skew handling."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "25")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample extract sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark, slicing_spark, sample_dir, awkward_dir):
    """Return (session, directory) for sample data with default settings, or edge-case data with hot-key slicing."""
    return (
        (spark, sample_dir)
        if request.param == "sample"
        else (slicing_spark, awkward_dir)
    )


@pytest.fixture
def extract(tmp_path_factory):
    """Factory that writes the given rows as an extract, with all other tables empty, and returns its directory."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), **tables)


@pytest.fixture
def warehouse_with(spark, extract, tmp_path_factory):
    """Factory that creates a new warehouse seeded with the given rows."""
    return lambda **tables: Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), extract(**tables)
    )
