"""Fixtures: one Spark session, and the folders of tables that the queries are checked on."""

import os
from pathlib import Path

import pytest

from assayer.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="comma-separated folders under TEST_DATA_DIR on which the queries are checked",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        table_sets = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("table_set", table_sets, scope="session")


@pytest.fixture(scope="session")
def sf_dir(table_set):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / table_set)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with DST to catch unintended shifts of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins and again with the salted joins used for large lookups."""
    if request.param == "salted":
        monkeypatch.setattr("assayer.operators.lookup.MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def small_splits(spark):
    """Force Spark to read even tiny files in multiple input splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
