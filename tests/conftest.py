"""Fixtures for the shared Spark session and the end-to-end test datasets."""

import os
from pathlib import Path

import pytest

from shelfcast import Warehouse
from shelfcast.session import build_session
from tests.support.datasets import Dataset, write_dirty_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder below TEST_DATA_DIR to run the jobs on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A zone far from UTC with daylight saving time exposes accidental time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def given_data(request):
    return Dataset(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_dirty_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["given_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)
