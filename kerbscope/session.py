"""Spark session setup, thresholds for choosing physical plans, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Session config keys that select the execution plan. They never affect results.
BROADCAST_ROWS_KEY = "spark.kerbscope.broadcastRows"
TASK_ROWS_KEY = "spark.kerbscope.taskRows"
PATH_ROWS_KEY = "spark.kerbscope.pathRows"

_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run consists of many short jobs, so planning and repeated codegen are a large overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config, overridden by ``conf``."""
    merged_conf = {**_SESSION_CONF, **(conf or {})}
    return (
        SparkSession.builder.appName("kerbscope").config(map=merged_conf).getOrCreate()
    )


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count at which a narrow table may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "1000000"))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per task for a single window partition, subgraph or map tile."""
    return int(spark.conf.get(TASK_ROWS_KEY, "200000"))


def path_rows(spark: SparkSession) -> int:
    """Return the maximum (source, node) pairs that a tiled shortest-path search holds at once."""
    return int(spark.conf.get(PATH_ROWS_KEY, "1000000000"))


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work on small data."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently for better cluster utilisation and return their results."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``conf`` to the session, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kerbscope-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs that have no output folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
