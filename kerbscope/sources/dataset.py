"""Input tables for one city, stored as ``<name>.parquet`` in a single folder."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.schema import RECORD_SCHEMA, UPDATE_SCHEMA

# The label table is configuration: it is inlined as a literal list in every query plan.
_MAX_LABELS = 10_000


class Dataset:
    """Lazy table readers with explicit schemas, so opening a table triggers no Spark job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @cached_property
    def records(self) -> DataFrame:
        """The loaded export: one raw row per ticket, sequenced by ``source_order``."""
        return self._read("violation_records", RECORD_SCHEMA)

    @cached_property
    def records_as_stored(self) -> DataFrame:
        """The loaded export with its stored schema, for schema validation."""
        return self.spark.read.parquet(self.path("violation_records"))

    @cached_property
    def updates(self) -> DataFrame:
        """Incremental deliveries, sequenced by ``delivery_no`` and ``update_order``."""
        return self._read("record_updates", UPDATE_SCHEMA)

    @cached_property
    def export_files(self) -> DataFrame:
        """An archive of raw CSV exports, one row per file."""
        return self._read("export_files", "file_name string, content string")

    @cached_property
    def patrol_requests(self) -> DataFrame:
        """Requests for patrol plans."""
        fields = "police_station string, top_k int, units int, start_lat double, start_lon double"
        return self._read("patrol_requests", f"request_id bigint, {fields}")

    @cached_property
    def what_if_picks(self) -> DataFrame:
        """The ranked-list positions cleared in each what-if scenario."""
        return self._read("what_if_picks", "scenario_id bigint, list_position int")

    @cached_property
    def device_duties(self) -> DataFrame:
        """Logged duty periods of the ticketing devices, with timestamps as unparsed strings."""
        fields = "device_id string, police_station string, started_at string, ended_at string"
        area_fields = "latitude double, longitude double, radius_km double"
        return self._read("device_duties", f"{fields}, {area_fields}")

    @cached_property
    def settings(self) -> Settings:
        """The default settings with this city's list of parking offences."""
        rows = self._read("parking_labels", "violation string").take(_MAX_LABELS + 1)
        if len(rows) > _MAX_LABELS:
            raise ValueError(
                f"{self.path('parking_labels')} lists over {_MAX_LABELS} labels."
            )
        return replace(
            DEFAULTS, labels=tuple(sorted({row.violation for row in rows} - {None}))
        )
