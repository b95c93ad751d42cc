"""Streaming jobs that deduplicate parking events and process each one on its first arrival."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbscope.activity.drill_down import tag_events, with_hotspot_rank
from kerbscope.cleaning.events import (
    EVENT_KEY,
    SOURCE_ORDER,
    extract_candidate_events,
    with_parsed_timestamps,
)
from kerbscope.features.fields import CELL_KEY, with_cell_key
from kerbscope.functions.times import hour_start
from kerbscope.incremental.merges import build_event_index
from kerbscope.incremental.refresh import refresh_summary
from kerbscope.offenders.vehicles import deduplicate_vehicle_records
from kerbscope.operators.frames import (
    aggregate,
    assign,
    first_per_key,
    materialise,
    over,
)
from kerbscope.operators.summaries import AggregationSpec
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.key_index import KeyIndex
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.run_folder import RunFolder
from kerbscope.sources.schema import COORDINATE_COLUMNS, SOURCE_COLUMNS
from kerbscope.streaming.arrivals import (
    AVAILABLE_NOW_TRIGGER,
    StateSizing,
    Trigger,
    start,
)

_LOCATION_TIME_COLUMNS = (*COORDINATE_COLUMNS, "created_datetime")


class EventJob(ABC):
    """Clean incoming records and write each micro-batch's new events as a layer of ``events``.

    Attributes:
        columns: The source columns that the job retains.
        order: The ordering columns that determine which duplicate came first.
        table_keys: The job's additional tables, mapped to their upsert keys (empty if append-only).
    """

    columns: Sequence[str] = SOURCE_COLUMNS
    order: Sequence[str] = SOURCE_ORDER
    table_keys: ClassVar[Mapping[str, Sequence[str]]] = {}

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.events = LayeredTable(spark, f"{folder}/events")
        self.tables = {
            name: LayeredTable(spark, f"{folder}/{name}", key)
            for name, key in self.table_keys.items()
        }

    @property
    def inputs(self) -> list[str]:
        """The columns that the job requires from incoming records."""
        names = [
            *self.order,
            "id",
            "violation_type",
            *COORDINATE_COLUMNS,
            *self.columns,
        ]
        return list(dict.fromkeys(names))

    def start(
        self,
        records: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        sizing: StateSizing = StateSizing(),
    ) -> StreamingQuery:
        """Start the query on a stream of raw records, or resume it from the checkpoint.

        The only state is a running count per key. A key is new if its count in this batch equals its
        running count, which works for any arrival order and needs no timestamps. Unlike
        ``dropDuplicates``, this keeps the earliest record and pre-aggregates before the shuffle.
        """
        candidates = extract_candidate_events(records, self.settings).select(
            *self._kept
        )
        duplicate_counts = aggregate(candidates, EVENT_KEY, ever="count(*)").where(
            "ever > 1"
        )
        combined = candidates.unionByName(duplicate_counts, allowMissingColumns=True)
        writer = combined.writeStream.outputMode("update").foreachBatch(
            self._take_batch
        )
        return start(self.spark, writer, self.folder, trigger, sizing)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def compact(self) -> None:
        """Snapshot each table so that reads merge fewer layers. Call this between runs."""
        for table in (self.events, *self.tables.values()):
            table.compact()

    @property
    def _kept(self) -> list[str]:
        return list(dict.fromkeys([*self.order, *EVENT_KEY, *self.columns]))

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The ordering columns come first in the struct, so min() selects the earliest record.
        struct_fields = ", ".join(name for name in self._kept if name not in EVENT_KEY)
        first_records = aggregate(
            batch_df,
            EVENT_KEY,
            copy=f"min(struct({struct_fields})) FILTER (WHERE ever IS NULL)",
            is_new="count_if(ever IS NULL) = coalesce(max(ever), 1)",
        )
        first_records = first_records.where("is_new").select(*EVENT_KEY, "copy.*")
        events = with_parsed_timestamps(
            first_records.select(*self._kept), self.settings
        )
        if self.events.has(batch_id):
            # A retried batch is already written, but Spark must still evaluate it to update the state.
            events.write.format("noop").mode("append").save()
        else:
            self.events.write(self._select(events), batch_id)
        self._follow_up(batch_id)

    def _select(self, events: DataFrame) -> DataFrame:
        """Transform a batch's new events before they are written."""
        return events

    def _follow_up(self, batch_id: int) -> None:
        """Update the job's derived tables from a written batch. Must be idempotent."""


class CleanEventsJob(EventJob):
    """Maintain the cleaned events table, with all source columns or a chosen subset."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        columns: Sequence[str] = SOURCE_COLUMNS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.columns = columns

    def result(self) -> DataFrame:
        return self.events.read()


class CellHoursJob(EventJob):
    """Maintain hourly event and distinct vehicle counts per cell. Late records update past hours."""

    columns = (*_LOCATION_TIME_COLUMNS, "vehicle_number")
    _summary = AggregationSpec(
        keys=(*CELL_KEY, "hour_start"),
        sums={"violation_events": "1"},
        distinct={"unique_vehicles": "vehicle_number"},
    )
    table_keys = {"cell_hours": _summary.keys}

    def result(self) -> DataFrame:
        return self.tables["cell_hours"].read()

    def _select(self, events: DataFrame) -> DataFrame:
        with_hour = assign(
            events, hour_start=hour_start("created_datetime", self.settings.time_zone)
        )
        with_cell = with_cell_key(
            with_hour.where("hour_start IS NOT NULL"), self.settings
        )
        cell_hour_events = with_cell.select(*self._summary.keys, "vehicle_number")
        return cell_hour_events.sortWithinPartitions("hour_start")

    def _follow_up(self, batch_id: int) -> None:
        summary_table = self.tables["cell_hours"]
        refresh_summary(
            summary_table, self.events, self._summary, time_key="hour_start"
        )


class ChronicAlertsJob(EventJob):
    """Emit one alert per vehicle, in the batch where it reaches the chronic offender threshold.

    ``early_records`` retains a vehicle's records only up to the threshold, however many more arrive.
    """

    columns = ("vehicle_number", "created_datetime")
    table_keys = {"alerts": (), "early_records": ()}

    def result(self) -> DataFrame:
        return self.tables["alerts"].read()

    def _select(self, events: DataFrame) -> DataFrame:
        return events.where("vehicle_number IS NOT NULL AND id IS NOT NULL").drop(
            "violation"
        )

    def _follow_up(self, batch_id: int) -> None:
        early_records = self.tables["early_records"]
        if not early_records.has(batch_id):
            early_records.write(
                self._count_on(
                    early_records, self.events.added(batch_id - 1, batch_id)
                ),
                batch_id,
            )
        at_threshold = early_records.added(batch_id - 1, batch_id).where(
            f"record_no = {self.settings.chronic_records}"
        )
        alerts = at_threshold.selectExpr(
            "vehicle_number",
            "id AS alert_id",
            "source_order AS alert_source_order",
            "created_datetime AS alert_created_at",
            "first_source_order",
        )
        self.tables["alerts"].write(alerts, batch_id)

    def _count_on(
        self, early_records: LayeredTable, new_events: DataFrame
    ) -> DataFrame:
        """Number each vehicle's new records after its stored ones, keeping those up to the threshold."""
        vehicle_key = ["vehicle_number"]
        order_cols = ["is_new", "source_order"]
        records = assign(new_events, is_new="true")
        if early_records.last_layer() is not None:
            index = KeyIndex(
                early_records, [*vehicle_key, "id", "source_order", "created_datetime"]
            )
            existing = index.matching(new_events, vehicle_key).drop("layer")
            records = records.unionByName(assign(existing, is_new="false"))
        tickets = deduplicate_vehicle_records(records, order_cols)
        numbered = first_per_key(
            tickets, vehicle_key, order_cols, self.settings.chronic_records, "record_no"
        )
        numbered = assign(
            numbered,
            first_source_order=f"first(source_order) {over(vehicle_key, order_cols)}",
        )
        return numbered.where("is_new").drop("is_new")


class HotspotActivityJob(EventJob):
    """Count new events from later deliveries, per day and per hotspot of a completed run."""

    columns = _LOCATION_TIME_COLUMNS
    order = ("delivery_no", "update_order")
    _summary = AggregationSpec(
        keys=("cluster_id", "event_date", "rank"),
        sums={"new_events": "1", "unknown_cell_events": "int(NOT is_known_cell)"},
    )
    table_keys = {"hotspot_days": _summary.keys}

    def __init__(
        self, run: RunFolder, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(run.spark, folder, settings)
        self._known = build_event_index(run.events())
        self._known_through = run.events().last_layer()
        self._clustered = materialise(
            run.load("clustered_cells").select(*CELL_KEY, "cluster_id")
        )
        self._ranked = materialise(
            run.load("ranked_hotspots").select("cluster_id", "rank")
        )

    def result(self) -> DataFrame:
        return self.tables["hotspot_days"].read()

    def _select(self, events: DataFrame) -> DataFrame:
        new_events = self._known.unseen(events, EVENT_KEY, self._known_through)
        return with_hotspot_rank(
            tag_events(new_events, self._clustered, self.settings), self._ranked
        )

    def _follow_up(self, batch_id: int) -> None:
        refresh_summary(self.tables["hotspot_days"], self.events, self._summary)
