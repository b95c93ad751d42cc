"""A Parquet table partitioned by month, with atomic replacement of multiple partitions."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kerbscope.session import session_conf
from kerbscope.sources import formats, storage
from kerbscope.sources.versions import Version, VersionStore

# Spark's partition name for null values.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Lets a task write up to this many month partitions concurrently, avoiding a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class MonthlyTable:
    """A versioned table partitioned by a nullable ``month`` date, which allows partition pruning.

    Each version stores only the months it replaced, and its metadata maps every month to the version
    holding it. A row that moves between months is therefore always visible in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def current(self) -> Version:
        """Return the latest published version, or raise ``MissingOutputError`` if there is none."""
        if (current := self.versions.current()) is None:
            raise formats.MissingOutputError(
                f"No table was saved at {self.versions.path} yet."
            )
        return current

    def read(
        self, months: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read all rows or the ``months`` from ``collect_month_partitions``, optionally at a ``version``."""
        version = version or self.current()
        partitions_by_folder = {}
        for month, version_no in version.note["months"].items():
            if months is None or month in months:
                partitions_by_folder.setdefault(
                    self.versions.folder(version_no), []
                ).append(f"month={month}")
        dfs = [
            formats.load_parts(self.spark, *item)
            for item in partitions_by_folder.items()
        ]
        return reduce(
            DataFrame.union, dfs or [formats.load(self.spark, version.folder).limit(0)]
        )

    def newest_month(self) -> DataFrame:
        """Read the latest non-empty month partition, ignoring rows with a null month."""
        months = sorted(set(self.current().note["months"]) - {_NULL_MONTH_PARTITION})
        return self.read(months[-1:])

    def replace(
        self, months: Collection[str], rows: DataFrame, /, **metadata: Any
    ) -> None:
        """Overwrite the partitions in ``months``, and any others present in ``rows``, with ``rows``.

        Rows are not shuffled: each task writes one file per month for which it has rows.
        """
        current = self.versions.current()
        draft = self.versions.draft()
        with session_conf(self.spark, _CONCURRENT_WRITERS_CONF):
            formats.save(
                rows, draft.folder, replace=False, partition_by=["month"], regroup=False
            )
        existing_months = current.note["months"] if current else {}
        version_by_month = {
            month: version_no
            for month, version_no in existing_months.items()
            if month not in months
        }
        for folder in storage.glob_paths(self.spark, draft.folder, "month=*"):
            version_by_month[folder.rpartition("=")[2]] = draft.number
        self.versions.publish(draft, months=version_by_month, **metadata)


def collect_month_partitions(rows: DataFrame) -> set[str]:
    """Return the distinct month partition values in ``rows``, such as ``2025-03-01``."""
    months_df = rows.selectExpr(
        f"coalesce(string(month), '{_NULL_MONTH_PARTITION}')"
    ).distinct()
    return {month for (month,) in months_df.collect()}
