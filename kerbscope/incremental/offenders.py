"""Incremental refresh of the vehicle table from an append-only events table.

Each row has a ``state`` struct with the extra fields needed for merging. A refresh therefore only
reads the new events, looks up their tickets and vehicle numbers in two indexes, and writes the
vehicles that have new records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbscope.incremental.merges import DELIVERY_ORDER, build_event_index
from kerbscope.offenders.vehicles import (
    format_vehicle_stats,
    merged_tallies,
    deduplicate_vehicle_records,
    aggregate_vehicle_stats,
)
from kerbscope.operators.frames import aggregate, assign, first_per_key, materialise
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.key_index import KeyIndex
from kerbscope.sources.layered_table import LayeredTable

_VEHICLE_KEY = ["vehicle_number"]
_TICKET_KEY = ["id", "vehicle_number"]
_STATE_COLUMNS = ("listed_types", "previous_records", "chronic_since_delivery")


def open_offender_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open the vehicle table maintained by ``refresh_offenders``."""
    return LayeredTable(spark, path, _VEHICLE_KEY)


def build_offender_index(offenders: LayeredTable) -> KeyIndex:
    """Build an index of the aggregates stored for each vehicle number."""
    return KeyIndex(
        offenders,
        [*_VEHICLE_KEY, "violation_records", "first_seen", "last_seen", "state"],
    )


def build_initial_offenders(
    events: DataFrame, settings: Settings, order_by: Sequence[str]
) -> DataFrame:
    """Build the ``repeat_offenders`` rows with the ``state`` needed for incremental refreshes."""
    vehicle_stats = assign(
        aggregate_vehicle_stats(events, settings, order_by),
        previous_records="violation_records",
        chronic_since_delivery="int(NULL)",
    )
    return _with_state(vehicle_stats, settings)


def refresh_offenders(
    offenders: LayeredTable,
    events: LayeredTable,
    settings: Settings = DEFAULTS,
    tickets: KeyIndex | None = None,
    plates: KeyIndex | None = None,
) -> None:
    """Merge in the layers added to ``events`` since the last refresh.

    The output layer is numbered after the last event layer it covers, so a repeated or interrupted
    refresh never double-counts. A new label on a ticket already counted for the vehicle has no
    effect. In ``state``, ``previous_records`` keeps the vehicle's initial count (null if it first
    appeared later), and ``chronic_since_delivery`` is the delivery in which it became chronic.

    To reuse indexes across refreshes, pass ``tickets`` from ``build_event_index`` and ``plates``
    from ``build_offender_index``, each prepared with ``for_backlog`` over all deliveries not yet
    merged into the vehicle table.
    """
    processed_layer = offenders.last_layer()
    latest_layer = events.last_layer()
    tickets = tickets or build_event_index(events)
    plates = plates or build_offender_index(offenders)
    if processed_layer is None:
        offenders.write(
            build_initial_offenders(
                events.read(latest_layer), settings, DELIVERY_ORDER
            ),
            latest_layer,
        )
    elif processed_layer != latest_layer:
        incoming = deduplicate_vehicle_records(
            events.added(processed_layer, latest_layer), DELIVERY_ORDER
        )
        incoming = incoming.select(
            *_TICKET_KEY, *DELIVERY_ORDER, "vehicle_type", "created_datetime"
        )
        new_records = materialise(
            tickets.unseen(incoming, _TICKET_KEY, through=processed_layer)
        )
        existing = plates.lookup(new_records).select("*", "state.*").drop("state")
        offenders.write(
            _with_state(
                _merge_offender_counts(existing, new_records, settings), settings
            ),
            latest_layer,
        )
    plates.update()


def _merge_offender_counts(
    existing: DataFrame, new_records: DataFrame, settings: Settings
) -> DataFrame:
    """Merge ``new_records`` into the ``existing`` aggregates of the affected vehicles."""
    chronic_threshold = settings.chronic_records
    earliest = first_per_key(
        new_records.where("id IS NOT NULL"),
        _VEHICLE_KEY,
        DELIVERY_ORDER,
        chronic_threshold,
    )
    partial_stats = assign(existing, held_records="violation_records")
    for new_stats in (
        aggregate_vehicle_stats(new_records, settings, DELIVERY_ORDER),
        aggregate(
            earliest, _VEHICLE_KEY, deliveries="sort_array(collect_list(delivery_no))"
        ),
    ):
        partial_stats = partial_stats.unionByName(new_stats, allowMissingColumns=True)
    records_needed = (
        f"int(greatest({chronic_threshold} - coalesce(max(held_records), 0), 0))"
    )
    threshold_delivery = f"get(max(deliveries), {records_needed} - 1)"
    return merged_tallies(
        partial_stats,
        settings,
        previous_records="max(previous_records)",
        chronic_since_delivery=f"coalesce(max(chronic_since_delivery), {threshold_delivery})",
    )


def _with_state(vehicle_stats: DataFrame, settings: Settings) -> DataFrame:
    stats_with_state = assign(
        vehicle_stats, state=f"struct({', '.join(_STATE_COLUMNS)})"
    )
    return format_vehicle_stats(stats_with_state, settings).drop(*_STATE_COLUMNS)
