"""Shared fixtures for the Spark session, test tables and size limits."""

import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from lodgelens import schemas
from lodgelens.session import build_session
from lodgelens.sources.tables import table_path
from tests.support.frames import override_size_limits


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR to check queries on",
    )
    parser.addoption(
        "--slow", action="store_true", help="also fit the models at their full settings"
    )


def pytest_runtest_setup(item: pytest.Item) -> None:
    if item.get_closest_marker("slow") and not item.config.getoption("--slow"):
        pytest.skip("needs --slow")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for name in schemas.STANDARD_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        yield connection


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that small inputs exercise the range-partitioned, salted and sharded code paths."""
    with override_size_limits(spark, small_table_rows=2, rows_per_task=40):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
