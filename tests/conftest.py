from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from zonalis.session import start_session

LOCAL_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # The tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disabled in tests because the library must not depend on this setting.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Start the SQL comparisons first so their threads run concurrently with subdirectory tests.

    The remaining tests run after the comparisons finish, as some patch code the comparisons use.
    """
    sql_tests = [
        item for item in items if item.path.name == "test_queries_match_sql.py"
    ]
    subdir_tests = [item for item in items if item.path.parent != Path(__file__).parent]
    items[:] = dict.fromkeys([*sql_tests[:1], *subdir_tests, *sql_tests, *items])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session("zonalis-tests", LOCAL_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def big_spark(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled and a time zone that has DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out put")
