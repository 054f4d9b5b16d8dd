"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to a dataset of 1,000 documents, their labels and sample pages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
