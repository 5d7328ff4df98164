"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests.awkward_rows import write_edge_case_tables
from tests.comparison import connect_duckdb
from tests.session_settings import LARGE_SCALE_CONFIG, configured

hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a Spark session set to UTC+05:45 to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark) -> Iterator[None]:
    """Disable broadcasts and inlined word lists, and treat almost every key as a hot key."""
    with configured(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(params=["small scale", "large scale"])
def either_scale(request, spark) -> Iterator[None]:
    """Run a test once with the default limits and once with the large-scale code paths."""
    with configured(
        spark, LARGE_SCALE_CONFIG if request.param == "large scale" else {}
    ):
        yield


def get_test_data_dir(scale: str) -> str:
    """Return the directory under TEST_DATA_DIR for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def small_db(small):
    return connect_duckdb(small)


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> str:
    """Extend the smallest dataset with edge cases: nulls, duplicates, unusual text and malformed payloads."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_db(awkward):
    return connect_duckdb(awkward)
