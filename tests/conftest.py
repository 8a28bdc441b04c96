"""Shared fixtures for the SparkSession and source table directories."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_source_file
from tests.compare import assert_matches_sql
from trialstar import get_session
from trialstar.operators.lookup import BROADCAST_LIMIT_KEY
from trialstar.queries import discover_queries
from trialstar.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Disable the optimizing JIT compiler: it doesn't pay off for thousands of tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Session with broadcast joins and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated sample tables with 5,000 trials."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of edge-case tables, each split across three files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        for part in range(3):
            write_source_file(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty source tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_source_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="session", autouse=True)
def sql_comparisons(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple, Future]]:
    """Futures for the selected Spark-to-DuckDB comparisons, keyed by query name and ``sql_case``.

    A small query leaves most cores idle, so comparisons run in a thread pool from session start.
    """

    def compare(name: str, session: SparkSession, data_dir: str) -> None:
        assert_matches_sql(discover_queries()[name](session, data_dir), name, data_dir)

    selected = [
        (item.callspec.params["name"], item.callspec.params["sql_case"])
        for item in request.session.items
        if "sql_case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, case): pool.submit(compare, name, *map(request.getfixturevalue, case))
        for name, case in selected
    }
    pool.shutdown(cancel_futures=True)
