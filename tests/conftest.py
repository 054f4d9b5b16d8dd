"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from fleetlens.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import LandingZone


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def fleet() -> str:
    """Return the path to a realistic 40-host dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(spark, tmp_path_factory) -> str:
    """Write a small dataset of edge-case rows and return its path."""
    landing = LandingZone(tmp_path_factory.mktemp("awkward"))
    for table, rows in generate_edge_case_tables(seed=7).items():
        landing.add(table, rows)
    return landing.source


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    """Create an empty landing zone."""
    return LandingZone(tmp_path / "landed")


@pytest.fixture
def output(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")
