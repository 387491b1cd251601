"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from shelfscope.session import build_session
from tests import awkward
from tests.helpers import lowered_thresholds, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop():
    """Return the path to a realistic dataset with 10,000 reviews."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    """Write a small dataset of mostly edge cases and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "awkward_shop", "empty_shop"])
def any_shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with lowered_thresholds(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
