"""Shared fixtures for the local Spark session and test data folders."""

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tallyworks.operators.frames import local_frame
from tallyworks.session import build_session

pytest.register_assert_rewrite("tests.checks")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.tallyworks.trainingTasks": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")


def get_test_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_folder("sf0.01")
