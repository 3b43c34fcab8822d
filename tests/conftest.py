from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyloom.runtime import BROADCAST_ROWS, LOCAL_CELLS, ROWS_PER_SLICE, build_session
from tallyloom.sources.store import TableStore
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a time zone far from UTC to expose unintended date shifts.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Create a session with low size thresholds, so that small inputs exercise the large-data query plans."""
    session = spark.newSession()
    for limit, value in {ROWS_PER_SLICE: 40, BROADCAST_ROWS: 1, LOCAL_CELLS: 3}.items():
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request) -> SparkSession:
    """Parametrise a test over the ``spark`` and ``large_spark`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
