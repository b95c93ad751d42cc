"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from kerbscope.catalog import get_named_queries
from kerbscope.session import (
    BROADCAST_ROWS_KEY,
    TASK_ROWS_KEY,
    build_session,
    session_conf,
)
from tests.helpers import DuckDbOracle

SESSION_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=400m",
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone far from UTC with daylight saving to expose any session time zone dependency.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset", default="sf0.01", help="folder below TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with pytest.MonkeyPatch.context() as monkeypatch:
        # Start outside the repository so Python workers cannot import the package, as on a cluster.
        monkeypatch.chdir(tmp_path_factory.mktemp("executor"))
        session = build_session(SESSION_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, pytestconfig: pytest.Config) -> str:
    return str(data_root / pytestconfig.getoption("dataset"))


@pytest.fixture(scope="session")
def answers(data_dir: str) -> DuckDbOracle:
    return DuckDbOracle(data_dir)


@pytest.fixture(scope="session")
def ask(spark: SparkSession, data_dir: str, request: pytest.FixtureRequest) -> Callable:
    """Return a function that gets a named query's result on the dataset as an Arrow table.

    Job scheduling dominates the runtime on small data, so all queries named in the selected
    tests' ``query`` parameter are run concurrently up front.
    """
    queries = get_named_queries()

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    query_names = dict.fromkeys(
        params["query"] for params in test_params if "query" in params
    )
    with ThreadPoolExecutor(6) as executor:
        futures = {name: executor.submit(run_query, name) for name in query_names}
    return lambda name: futures[name].result() if name in futures else run_query(name)


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default thresholds, then with low ones that force large-data plans."""
    thresholds = {
        BROADCAST_ROWS_KEY: "3",
        TASK_ROWS_KEY: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, thresholds if request.param == "large plans" else {}):
        yield
