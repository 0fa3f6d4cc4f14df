"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.operators import baskets, key_filters, ranges, slices
from starloom.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with two attempts per task and a daylight saving time zone, which must not affect results."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small source tables of edge cases and return their folder."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty source tables and return their folder."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def _tiny_limits() -> Iterator[None]:
    """Lower thresholds so small inputs hit the large-scale paths: slicing, chunking, key shuffles and bulk baskets."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slices, "MIN_ROWS_PER_SLICE", 3)
        patch.setattr(ranges, "CHUNK_LENGTH", 2)
        patch.setattr(key_filters, "MAX_BROADCAST_KEYS", 30)
        patch.setattr(key_filters, "MAX_FILES_FOR_ONE_RANGE", 1)
        patch.setattr(baskets, "MAX_ORDINARY_ROWS", 4)
        patch.setattr(baskets, "PROFILES_PER_BLOCK", 4)
        yield


tiny_limits = pytest.fixture(_tiny_limits, name="tiny_limits")
tiny_limits_for_class = pytest.fixture(
    _tiny_limits, name="tiny_limits_for_class", scope="class"
)


@pytest.fixture
def database_url(spark: SparkSession, tmp_path: Path) -> Callable[[str], str]:
    """Return a JDBC URL factory for in-memory Derby databases embedded in the Spark JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return lambda name: f"jdbc:derby:memory:{tmp_path}/{name};create=true"
