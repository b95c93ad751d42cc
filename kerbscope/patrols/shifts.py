"""Sessionisation of each device's tickets into observed shifts, a baseline for planned routes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions.geo import route_km
from kerbscope.operators.frames import aggregate, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.ordering import order_groups

_TICKET_COLUMNS = ("source_order", "created_datetime", "latitude", "longitude")
_SHIFT_KEY = ("device_id", "shift_no")


def observed_shifts(
    tagged_events: DataFrame, ranked: DataFrame, gap_minutes: int = 60
) -> DataFrame:
    """Return the time range, ticket count, distance and impact covered per device and shift.

    ``tagged_events`` must include ``cluster_id``. A gap longer than ``gap_minutes`` between a
    device's consecutive tickets starts a new shift.
    """
    ranked = materialise(ranked)
    valid_events = tagged_events.where(
        "device_id IS NOT NULL AND created_datetime IS NOT NULL"
    )
    gap_micros = "unix_micros(created_datetime) - unix_micros(before.created_datetime)"
    leg = route_km("before.latitude", "before.longitude", "latitude", "longitude")
    tickets = (
        order_groups(
            valid_events.select(
                "device_id", *_TICKET_COLUMNS, "violation", "cluster_id"
            ),
            ["device_id"],
            ["created_datetime", "source_order", "violation"],
        )
        .previous("before", _TICKET_COLUMNS)
        # A ticket's events are adjacent, so this deduplicates by ticket without another shuffle.
        .where("NOT source_order <=> before.source_order")
        .with_columns(
            starts_shift=f"coalesce({gap_micros} > {gap_minutes * 60_000_000}, true)"
        )
        .running_sums(shift_no="int(starts_shift)")
        .result()
    )
    visits = aggregate(
        tickets,
        [*_SHIFT_KEY, "cluster_id"],
        started_at="min(created_datetime)",
        ended_at="max(created_datetime)",
        tickets="count(*)",
        distance_km=f"sum(IF(starts_shift, 0D, {leg}))",
    )
    scores = ranked.select("cluster_id", "impact_score")
    return aggregate(
        lookup_join(visits, scores, ["cluster_id"], "left", row_count(ranked)),
        _SHIFT_KEY,
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        tickets="sum(tickets)",
        distance_km="sum(distance_km)",
        hotspot_count="count(impact_score)",
        coverage_score="coalesce(sum(impact_score), 0D)",
    )
