"""Helpers for reading incoming files, starting streaming queries and replaying stored records."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from itertools import pairwise, zip_longest
from threading import Lock
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbscope.operators.frames import aggregate
from kerbscope.session import session_conf
from kerbscope.sources import storage

Trigger = Mapping[str, Any]

# The default trigger: process all available data, then stop. Suitable for scheduled jobs.
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config when it starts, so only one may override it at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StateSizing:
    """State partitioning for a stream. It is fixed at the first start, so allow for years of growth.

    Attributes:
        state_partitions: The number of state stores. Defaults to the session's shuffle partitions.
        salts: The number of salt buckets per key in a stream-stream join. Defaults to the
            square root of ``state_partitions``, with a minimum of 4.
    """

    state_partitions: int | None = None
    salts: int | None = None

    def __post_init__(self) -> None:
        if any(size is not None and size < 1 for size in asdict(self).values()):
            raise ValueError(f"The sizes must be positive: {self}")

    def kept_in(self, spark: SparkSession, folder: str) -> StateSizing:
        """Return the sizing persisted in ``folder``, saving this one first if the stream is new."""
        path = f"{folder}/sizing.json"
        if not (sizing_json := storage.read_text(spark, path)):
            partitions = self.state_partitions or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            sizing_json = json.dumps(
                asdict(
                    StateSizing(
                        partitions, self.salts or max(4, round(partitions**0.5))
                    )
                )
            )
            storage.write_text(spark, path, sizing_json)
        saved_sizes = json.loads(sizing_json)
        if any(
            size not in (None, saved_sizes[name]) for name, size in asdict(self).items()
        ):
            raise ValueError(
                f"The stream in {folder} has {saved_sizes}; other sizes need a new folder."
            )
        return StateSizing(**saved_sizes)


class Inbox:
    """A landing directory for Parquet files, which must arrive complete and in record order."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def stream(self) -> DataFrame:
        """Return a stream of incoming rows. Each micro-batch reads all new files recursively."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path)

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write ``df`` to the new subdirectory ``name``."""
        df.write.parquet(f"{self.path}/{name}")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger: Trigger,
    sizing: StateSizing,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in ``folder``."""
    partitions = sizing.kept_in(spark, folder).state_partitions
    conf = {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(partitions)}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    with _QUERY_START_LOCK, session_conf(spark, conf):
        return writer.start()


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into at most ``num_batches`` consecutive ranges of an integer column."""
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    quantiles = (
        aggregate(df, ends=f"approx_percentile({order_col}, array({fractions}), 100)")
        .first()
        .ends
    )
    boundaries = sorted(set(quantiles[:-1]) - {quantiles[-1]}) if quantiles else []
    predicates = [
        "true",
        *(f"{order_col} > {boundary}" for boundary in boundaries),
        "false",
    ]
    return [
        df.where(f"{above_lower} AND NOT {above_upper}")
        for above_lower, above_upper in pairwise(predicates)
    ]


def replay(
    batches_by_inbox: Mapping[Inbox, Iterable[DataFrame]],
    start_job: Callable[[], StreamingQuery],
) -> None:
    """Backfill a job by repeatedly writing one batch to each inbox and running it to completion.

    The job is restarted from its checkpoint each time, as it would be by a scheduler.
    """
    for batch_index, batches in enumerate(zip_longest(*batches_by_inbox.values())):
        for inbox, batch_df in zip(batches_by_inbox, batches):
            if batch_df is not None:
                inbox.deliver(batch_df, f"replay-{batch_index:05d}")
        start_job().awaitTermination()
