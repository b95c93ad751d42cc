"""Atomic publishing of full runs, so that readers never see a mix of tables from different runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from kerbscope.functions.literals import text
from kerbscope.operators.frames import aggregate
from kerbscope.plans.runs import STAGE_NAMES, STAGES, Step, run_steps
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.formats import MissingOutputError, resolve_data_folder
from kerbscope.sources.run_folder import RunFolder
from kerbscope.sources.versions import VersionStore

QualityCheck = Callable[[RunFolder], None]

# Maps each table to the column that holds its event count.
_EVENT_COUNT_COLUMNS = {
    "cells": "violation_count",
    "hour_counts": "violation_events",
    "weekday_counts": "violation_events",
    "clustered_cells": "violation_count",
    "hotspots": "point_count",
    "ranked_hotspots": "point_count",
}


class RunRejectedError(ValueError):
    """Raised by a quality check to prevent a run from being published."""


class PublishedRuns:
    """A versioned store with a folder per started run and a pointer to the last successful one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def publish(
        self,
        source: Step,
        settings: Settings = DEFAULTS,
        gates: Mapping[str, QualityCheck] | None = None,
    ) -> RunFolder:
        """Run all five stages in a new folder, then publish it as the current run.

        ``gates`` maps stage names to quality checks. Each check is called with the in-progress run
        after its stage and may raise to block publishing. Any failure leaves the current run
        unchanged, and no cleanup is needed before the next run.
        """
        gates = gates or {}
        if source is None or not set(gates) <= set(STAGE_NAMES):
            raise ValueError(
                f"A run needs a source of raw records, and gates among {STAGE_NAMES}."
            )
        steps = {stage.name: stage.step or source for stage in STAGES}
        steps |= {
            name: partial(_run_step_with_check, steps[name], gate)
            for name, gate in gates.items()
        }
        draft = self._versions.draft()
        run = RunFolder(self.spark, draft.folder)
        run_steps(run, settings, steps)
        self._versions.publish(draft)
        return run

    def current(self) -> tuple[int, RunFolder]:
        """Return the last published run's version number and outputs. Later runs never modify them.

        Raises:
            MissingOutputError: If no run has been published yet.
        """
        if (version := self._versions.current()) is None:
            raise MissingOutputError(
                f"No run has been published at {self._versions.path}."
            )
        return version.number, RunFolder(self.spark, version.folder)

    def table_totals(self) -> DataFrame:
        """Return the row count and event total of each published table, for reconciliation."""
        version_number, run = self.current()
        names = [name for stage in STAGES for name in stage.tables]
        count_dfs = (
            run.load(name).selectExpr(
                text(name), "1", f"bigint({_EVENT_COUNT_COLUMNS.get(name, 'NULL')})"
            )
            for name in names
        )
        values_sql = ", ".join(f"({text(name)}, 0, bigint(NULL))" for name in names)
        zero_counts = self.spark.sql(
            f"VALUES {values_sql} AS tables(table_name, rows, events)"
        )
        return aggregate(
            reduce(DataFrame.union, count_dfs, zero_counts),
            ["table_name"],
            published_run=str(version_number),
            row_count="sum(rows)",
            event_total="sum(events)",
        )


def resolve_run(spark: SparkSession, path: str) -> RunFolder:
    """Return the last run published to ``path``, falling back to the run stored directly in it."""
    return RunFolder(spark, resolve_data_folder(spark, path))


def _run_step_with_check(
    step: Step, gate: QualityCheck, run: RunFolder, settings: Settings
) -> None:
    step(run, settings)
    gate(run)
