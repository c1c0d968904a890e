"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pagetide.session import build_session
from pagetide.sources.files import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST gap at 02:00 on 9 March 2025.

    Results must not depend on the session time zone.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("pagetide tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def captures():
    """The folder that holds the sample captures sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(captures):
    return str(captures / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(captures):
    return str(captures / "sf0.1")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), files=3, **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )
