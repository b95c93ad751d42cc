"""Tag events with their hotspot and compute per-hotspot metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY, with_cell_key, with_time_fields
from kerbscope.hotspots.clustering import drop_noise
from kerbscope.offenders.vehicles import is_chronic
from kerbscope.operators.dbscan import NOISE
from kerbscope.operators.frames import (
    aggregate,
    assign,
    first_per_key,
    materialise,
    over,
    row_count,
    with_scalars,
)
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.summaries import AggregationSpec
from kerbscope.settings import DEFAULTS, Settings

_EXACT_DISTINCT_SUMMARY = AggregationSpec(
    keys=("cluster_id",),
    distinct={
        "exact_records": "id",
        "exact_vehicles": "vehicle_number",
        "exact_days": "event_date",
    },
    modes={"dominant_violation": "violation"},
)


def tag_events(
    events: DataFrame,
    clustered_cells: DataFrame,
    settings: Settings = DEFAULTS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add time fields, the cell key, ``is_known_cell`` and ``cluster_id`` to each event."""
    clustered_cells = materialise(clustered_cells)
    keyed_events = with_cell_key(with_time_fields(events, settings), settings)
    cluster_lookup = clustered_cells.select(*group_cols, *CELL_KEY, "cluster_id")
    joined = lookup_join(
        keyed_events,
        cluster_lookup,
        [*group_cols, *CELL_KEY],
        "left",
        row_count(clustered_cells),
    )
    return assign(
        joined,
        is_known_cell="cluster_id IS NOT NULL",
        cluster_id=f"coalesce(cluster_id, {NOISE})",
    )


def with_hotspot_rank(
    tagged_events: DataFrame, ranked_hotspots: DataFrame
) -> DataFrame:
    """Add the hotspot ``rank`` by joining on ``cluster_id``. Noise rows get a null rank."""
    ranked_hotspots = materialise(ranked_hotspots)
    rank_lookup = ranked_hotspots.select("cluster_id", "rank")
    return lookup_join(
        tagged_events, rank_lookup, ["cluster_id"], "left", row_count(ranked_hotspots)
    )


def compute_exact_distinct_counts(
    tagged_events: DataFrame, hotspots: DataFrame
) -> DataFrame:
    """Return exact and cell-based distinct counts of tickets, vehicles and days per hotspot."""
    hotspots = materialise(hotspots)
    exact_counts = _EXACT_DISTINCT_SUMMARY.of(drop_noise(tagged_events))
    return lookup_join(
        exact_counts, hotspots, ["cluster_id"], rows=row_count(hotspots)
    ).select(
        "cluster_id",
        *_EXACT_DISTINCT_SUMMARY.distinct,
        "dominant_violation",
        "unique_records",
        "unique_vehicles",
        "distinct_days",
    )


def build_chronic_watch_list(
    tagged_events: DataFrame, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` citywide chronic offenders per hotspot, ranked by tickets there."""
    with_plate = tagged_events.where("vehicle_number IS NOT NULL")
    offenders = aggregate(
        with_plate, ["vehicle_number"], violation_records="count(DISTINCT id)"
    )
    offenders = offenders.where(is_chronic("violation_records", settings))
    hotspot_counts = aggregate(
        lookup_join(drop_noise(with_plate), offenders, ["vehicle_number"]),
        ["cluster_id", "vehicle_number", "violation_records"],
        records_here="count(DISTINCT id)",
        last_seen_here="max(created_datetime)",
    )
    order_by = ["records_here DESC", "violation_records DESC", "vehicle_number"]
    return first_per_key(
        hotspot_counts.where("records_here > 0"),
        ["cluster_id"],
        order_by,
        top_n,
        "place",
    ).select(
        "cluster_id",
        "place",
        "vehicle_number",
        "records_here",
        "violation_records",
        "last_seen_here",
    )


def compute_weekly_trend(tagged_events: DataFrame) -> DataFrame:
    """Count events per hotspot for every week (starting Monday) that has events citywide."""
    daily_counts = aggregate(
        tagged_events, ["cluster_id", "event_date"], events="count(*)"
    )
    weekly_counts = materialise(
        aggregate(
            assign(daily_counts, week_start="trunc(event_date, 'WEEK')"),
            ["cluster_id", "week_start"],
            violation_events="sum(events)",
            active_days="count(*)",
        )
    )
    # The number of weeks bounds the size of this array and of each window partition below.
    calendar = aggregate(weekly_counts, city_weeks="collect_set(week_start)")
    hotspots = with_scalars(
        drop_noise(weekly_counts).select("cluster_id").distinct(), calendar
    )
    date_spine = hotspots.selectExpr("cluster_id", "explode(city_weeks) AS week_start")
    zero_filled = lookup_join(
        date_spine, weekly_counts, date_spine.columns, "left", row_count(weekly_counts)
    ).fillna(0)

    def rolling_sum_expr(frame_start: str, frame_end: str) -> str:
        window = over(
            ["cluster_id"],
            ["unix_date(week_start)"],
            f"RANGE BETWEEN {frame_start} AND {frame_end}",
        )
        return f"coalesce(sum(violation_events) {window}, 0)"

    return assign(
        zero_filled,
        previous_week_events=rolling_sum_expr("7 PRECEDING", "7 PRECEDING"),
        four_week_mean=f"{rolling_sum_expr('21 PRECEDING', 'CURRENT ROW')} / 4",
    )
