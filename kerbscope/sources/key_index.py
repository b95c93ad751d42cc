"""A persisted key index on a growing table, so a delivery reads only the files that may match.

The index is a copy of a few columns, sorted by the first into files of bounded size whose min and
max keys are stored in a small table. A lookup compares its keys with those bounds and opens only the
files whose range contains one. It therefore reads at most one file per key and sorted run, however
long the history, and far fewer if its ids are new or clustered.

Every update adds a run and merges it with earlier runs that are not much larger. This keeps both the
number of runs and the write amplification logarithmic in the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import (
    bloom_semi_join,
    semi_join_batch,
    anti_join_history,
)
from kerbscope.operators.ordering import order_groups
from kerbscope.session import task_rows
from kerbscope.sources import formats
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.versions import VersionStore


class _SortedRun(NamedTuple):
    version: int
    rows: int
    files: int


class KeyIndex:
    """An index of the ``columns`` and ``layer`` of every row ever written to a table.

    Lookups use the first column and treat null as a regular value. Each lookup first indexes any
    missing layers, so a failure between writing a layer and indexing it is harmless.
    """

    def __init__(self, table: LayeredTable, columns: Sequence[str]) -> None:
        self._spark = table.spark
        self._table = table
        self._columns = list(columns)
        self._lead = f"named_struct('value', {columns[0]})"
        self._versions = VersionStore(
            table.spark, f"{table.path}/_index/{'-'.join(columns)}"
        )

    def update(self) -> None:
        """Index the layers written since the last update."""
        self._current_runs()

    def rows(self) -> int:
        """Return the total number of rows ever written to the table."""
        return sum(run.rows for run in self._current_runs())

    def candidates(self, batch: DataFrame, through: int | None = None) -> DataFrame:
        """Return entries up to layer ``through`` from files that may contain a key of ``batch``."""
        entries = self._search(self._current_runs(), batch)
        return entries if through is None else entries.where(f"layer <= {through}")

    def matching(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the entries whose ``keys`` occur in ``batch``."""
        return semi_join_batch(self.candidates(batch), batch, keys)

    def lookup(self, batch: DataFrame, through: int | None = None) -> DataFrame:
        """Return a keyed table's latest entry per key in ``batch``, optionally as of a layer."""
        entries = semi_join_batch(
            self.candidates(batch, through), batch, self._table.key
        )
        return self._table.newest(entries)

    def unseen(
        self, batch: DataFrame, keys: Sequence[str], through: int | None = None
    ) -> DataFrame:
        """Return ``batch`` rows whose ``keys`` are not in the table, optionally as of a layer."""
        batch = materialise(batch)
        return anti_join_history(batch, self.candidates(batch, through), keys)

    def for_backlog(self, backlog: DataFrame) -> KeyIndex:
        """Return a caching index for a series of lookups whose keys must all occur in ``backlog``.

        The first lookup prefetches the entries for the whole backlog. Later lookups reuse them and
        search only the runs written since.
        """
        return _BacklogIndex(self._table, self._columns, backlog)

    def _search(self, runs: Sequence[_SortedRun], batch: DataFrame) -> DataFrame:
        """Load entries from the files in ``runs`` that may contain a key of ``batch``."""
        files_by_version = self._touched_files(
            [run for run in runs if run.files > 1], batch
        )
        dfs = [self._entries(run) for run in runs if run.files == 1]
        for version, files in files_by_version.items():
            dfs.append(
                formats.load_parts(self._spark, self._folder(version, "entries"), files)
            )
        return reduce(DataFrame.unionByName, dfs or [self._entries(runs[-1]).limit(0)])

    def _current_runs(self) -> list[_SortedRun]:
        """Index any missing layers and return the sorted runs, largest first."""
        current = self._versions.current()
        latest_layer = self._table.last_layer()
        indexed_layer = current.note["layer"] if current else None
        runs = [_SortedRun(*run) for run in current.note["runs"]] if current else []
        if current and indexed_layer == latest_layer:
            return runs

        entries = self._table.written(indexed_layer, latest_layer).select(
            *self._columns, "layer"
        )
        num_rows = entries.count()
        while runs and runs[-1].rows <= 2 * num_rows:
            run_to_merge = runs.pop()
            entries = entries.unionByName(self._entries(run_to_merge))
            num_rows = num_rows + run_to_merge.rows
        draft = self._versions.draft()
        runs.append(
            _SortedRun(
                draft.number,
                num_rows,
                max(1, math.ceil(num_rows / task_rows(self._spark))),
            )
        )
        self._write(runs[-1], entries)
        self._versions.publish(draft, layer=latest_layer, runs=runs)
        return runs

    def _write(self, run: _SortedRun, entries: DataFrame) -> None:
        def save(df: DataFrame, subfolder: str) -> None:
            formats.save(df, self._folder(run.version, subfolder), replace=False)

        if run.files == 1:
            save(entries.coalesce(1), "entries")
            return
        partitioned_df = entries.repartitionByRange(run.files, *self._columns)
        save(partitioned_df.sortWithinPartitions(*self._columns), "entries")
        keys = self._entries(run).selectExpr(
            "_metadata.file_name AS file", f"{self._lead} AS key"
        )
        bounds = aggregate(keys, ["file"], lowest="min(key)", highest="max(key)")
        save(assign(bounds, version=str(run.version)), "bounds")

    def _touched_files(
        self, runs: Sequence[_SortedRun], batch: DataFrame
    ) -> dict[int, list[str]]:
        """Return the files whose key range contains a key of ``batch``, grouped by run version."""
        if not runs:
            return {}
        bounds = (
            formats.load(self._spark, self._folder(run.version, "bounds"))
            for run in runs
        )
        endpoints = reduce(DataFrame.union, bounds).selectExpr(
            "stack(2, lowest, -1, highest, 1) AS (key, side)", "version", "file"
        )
        keys = batch.selectExpr(f"{self._lead} AS key", "0 AS side").distinct()
        points = endpoints.unionByName(keys, allowMissingColumns=True)
        num_rows = row_count(batch) + 2 * sum(run.files for run in runs)
        running_counts = order_groups(
            points, [], ["key", "side"], num_rows
        ).running_sums(passed="int(side = 0)")
        endpoints = running_counts.result().where("side != 0")
        files = aggregate(
            endpoints, ["version", "file"], is_touched="max(passed) > min(passed)"
        )
        # Collect to the driver, which needs the file list to plan the scan.
        files_by_version: dict[int, list[str]] = {}
        for version, file, _ in files.where("is_touched").collect():
            files_by_version.setdefault(version, []).append(file)
        return files_by_version

    def _entries(self, run: _SortedRun) -> DataFrame:
        return formats.load(self._spark, self._folder(run.version, "entries"))

    def _folder(self, version: int, subfolder: str) -> str:
        return f"{self._versions.folder(version)}/{subfolder}"


class _BacklogIndex(KeyIndex):
    """A ``KeyIndex`` that prefetches the entries for a backlog; see ``KeyIndex.for_backlog``."""

    def __init__(
        self, table: LayeredTable, columns: Sequence[str], backlog: DataFrame
    ) -> None:
        super().__init__(table, columns)
        self._keys = backlog.select(columns[0])

    @cached_property
    def _fetched(self) -> tuple[DataFrame, list[_SortedRun], int]:
        """The backlog's candidate entries, with the runs and last layer they cover."""
        runs = self._current_runs()
        keys = materialise(self._keys)
        entries = bloom_semi_join(
            super()._search(runs, keys), keys, f"xxhash64({self._columns[0]})"
        )
        return materialise(entries), runs, self._table.last_layer()

    def _search(self, runs: Sequence[_SortedRun], batch: DataFrame) -> DataFrame:
        entries, cached_runs, cached_layer = self._fetched
        new_runs = [run for run in runs if run not in cached_runs]
        if not new_runs:
            return entries
        # A cached run may have been merged into a new one, so filter by layer to avoid duplicates.
        return entries.unionByName(
            super()._search(new_runs, batch).where(f"layer > {cached_layer}")
        )
