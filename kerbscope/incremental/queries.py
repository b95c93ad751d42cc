"""Named queries that incrementally ingest a ``Dataset`` folder's deliveries into saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.features.cells import get_cell_columns
from kerbscope.incremental import merges, offenders, refresh
from kerbscope.incremental.restating import RestatedEvents
from kerbscope.plans.study import Study
from kerbscope.session import new_work_folder
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.layered_table import LayeredTable

# A whole number of weeks, so every weekday is equally represented.
_PERIOD_DAYS = 42


def append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery's new events in order and return the events table."""
    dataset = Dataset(spark, data_dir)
    events = LayeredTable(spark, new_work_folder(spark, "events"))
    for delivery in (
        merges.as_initial_delivery(dataset.records),
        *merges.iter_deliveries(dataset.updates),
    ):
        merges.append_new_events(events, delivery, dataset.settings)
    return events.read().select(
        "id",
        "violation",
        *merges.DELIVERY_ORDER,
        "latitude",
        "longitude",
        "vehicle_number",
        "police_station",
        "created_datetime",
    )


def upsert_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery in order and return the latest version of every record."""
    dataset = Dataset(spark, data_dir)
    versions = merges.open_version_table(spark, new_work_folder(spark, "versions"))
    for delivery in (
        merges.as_initial_delivery(dataset.records),
        *merges.iter_deliveries(dataset.updates),
    ):
        merges.upsert_versions(versions, delivery)
    return versions.read().select(
        "id",
        *merges.DELIVERY_ORDER,
        "modified_datetime",
        "vehicle_number",
        "violation_type",
        "validation_status",
        "validation_timestamp",
        "closed_datetime",
    )


def refresh_cell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the grid cell features with newly delivered events and return the cell table."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "refresh")
    events = LayeredTable(spark, f"{work_dir}/events")
    cells = refresh.open_cell_table(spark, f"{work_dir}/cells")
    for delivery in (
        merges.as_initial_delivery(dataset.records),
        merges.as_delivery(dataset.updates),
    ):
        merges.append_new_events(events, delivery, dataset.settings)
        refresh.refresh_cells(cells, events, dataset.settings)
    cell_features = cells.read().select(
        *get_cell_columns(), "added_events", "is_new_cell"
    )
    return cell_features.drop("grid_lat", "grid_lon")


def refresh_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each delivery in order and return the vehicles, including when any became chronic."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "offenders")
    events = LayeredTable(spark, f"{work_dir}/events")
    vehicles = offenders.open_offender_table(spark, f"{work_dir}/vehicles")
    event_index = merges.build_event_index(events).for_backlog(dataset.updates)
    offender_index = offenders.build_offender_index(vehicles).for_backlog(
        dataset.updates
    )
    for delivery in (
        merges.as_initial_delivery(dataset.records),
        *merges.iter_deliveries(dataset.updates),
    ):
        merges.append_new_events(events, delivery, dataset.settings, event_index)
        offenders.refresh_offenders(
            vehicles, events, dataset.settings, event_index, offender_index
        )
    history_columns = ("state.previous_records", "state.chronic_since_delivery")
    return vehicles.read().select("*", *history_columns).drop("state")


def restate_corrected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the month-partitioned events and return current and withdrawn events."""
    store = _build_restated_store(Dataset(spark, data_dir))
    return store.changes().select(
        "id",
        "violation",
        "change",
        "month",
        "latitude",
        "longitude",
        "vehicle_number",
        "validation_status",
        "created_datetime",
    )


def period_hotspot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotspots over the latest six weeks of corrected events, using partition pruning."""
    store = _build_restated_store(Dataset(spark, data_dir))
    return Study(store.latest(_PERIOD_DAYS), store.settings).ranked.select(
        "cluster_id",
        "rank",
        "centroid_lat",
        "centroid_lon",
        "point_count",
        "distinct_days",
        "betweenness_centrality",
        "impact_score",
    )


def _build_restated_store(dataset: Dataset) -> RestatedEvents:
    store = RestatedEvents(
        dataset.spark, new_work_folder(dataset.spark, "restated"), dataset.settings
    )
    store.load(dataset.records)
    store.correct(dataset.updates)
    return store
