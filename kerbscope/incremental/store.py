"""A city's incrementally maintained tables, stored in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.incremental import merges, offenders, refresh
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.layered_table import LayeredTable


class RecordStore:
    """Stores events, latest record versions, cells and vehicles. On failure, retry the last call."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self.events = LayeredTable(spark, f"{folder}/events")
        self.versions = merges.open_version_table(spark, f"{folder}/versions")
        self.cells = refresh.open_cell_table(spark, f"{folder}/cells")
        self.vehicles = offenders.open_offender_table(spark, f"{folder}/vehicles")

    def load(self, records: DataFrame) -> None:
        """Ingest the initial load."""
        self._merge(merges.as_initial_delivery(records))

    def update(self, updates: DataFrame) -> None:
        """Ingest any number of deliveries in one batch, equivalent to applying them in order."""
        self._merge(merges.as_delivery(updates))

    def compact(self) -> None:
        """Compact each table into a snapshot so reads do not have to merge many layers."""
        for table in (self.events, self.versions, self.cells, self.vehicles):
            table.compact()

    def _merge(self, delivery: DataFrame) -> None:
        merges.append_new_events(self.events, delivery, self.settings)
        merges.upsert_versions(self.versions, delivery)
        refresh.refresh_cells(self.cells, self.events, self.settings)
        offenders.refresh_offenders(self.vehicles, self.events, self.settings)
