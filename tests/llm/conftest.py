"""Corpus fixtures for the end-to-end tests."""

import os
from pathlib import Path

import pytest

from tests.llm.support import Corpus


@pytest.fixture(scope="session")
def corpus():
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
