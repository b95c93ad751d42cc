"""Aggregate events into grid cells, so downstream data volume is bounded by the grid size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY, with_cell_key, with_time_fields
from kerbscope.functions.literals import double, text
from kerbscope.functions.times import DAY_PARTS
from kerbscope.operators.summaries import AggregationSpec
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.schema import NO_JUNCTION

# Optional per-cell measures, in output order. Mean position and event count are always included.
ALL_MEASURES = (
    "unique_records",
    "distinct_days",
    "unique_vehicles",
    "police_station_count",
    "no_junction_share",
    "daytime_count",
    "overnight_count",
    "evening_count",
    "dominant_violation",
    "peak_hour",
)
SCORING_MEASURES = ("distinct_days", "no_junction_share")

_COUNT_EXPRS = {f"{part}_count": f"int(is_{part})" for part in DAY_PARTS}
_DISTINCT_COUNT_COLUMNS = {
    "unique_records": "id",
    "distinct_days": "event_date",
    "unique_vehicles": "vehicle_number",
    "police_station_count": "police_station",
}
_MODE_COLUMNS = {"dominant_violation": "violation", "peak_hour": "hour"}


def compute_cell_features(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
    measures: Sequence[str] = ALL_MEASURES,
) -> DataFrame:
    """Compute the mean position, event count and requested ``measures`` of each non-empty grid cell.

    Distinct counts are exact. ``unique_records`` and ``unique_vehicles`` shuffle about one row per
    event, so omit them when only clusters or scores are needed.
    """
    summary = build_cell_summary(settings, by, measures).of(
        with_cell_inputs(events, settings)
    )
    return finalize_cell_features(summary, settings).select(
        *by, *get_cell_columns(measures)
    )


def get_cell_columns(measures: Sequence[str] = ALL_MEASURES) -> list[str]:
    """Return the output column names of ``compute_cell_features``."""
    position_columns = ["grid_lat", "grid_lon", "latitude", "longitude"]
    return [
        *CELL_KEY,
        *position_columns,
        "violation_count",
        *(m for m in ALL_MEASURES if m in measures),
    ]


def with_cell_inputs(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the input columns required by the ``build_cell_summary`` aggregation."""
    return with_cell_key(with_time_fields(events, settings), settings)


def build_cell_summary(
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
    measures: Sequence[str] = ALL_MEASURES,
) -> AggregationSpec:
    """Build the per-cell aggregation spec, which supports incremental updates with new events."""
    if unknown := set(measures) - set(ALL_MEASURES):
        raise ValueError(f"Unknown cell measures: {sorted(unknown)}")

    def filter_requested(definitions: Mapping[str, str]) -> dict[str, str]:
        return {name: expr for name, expr in definitions.items() if name in measures}

    # Summing offsets from the cell centre has far less rounding error than summing raw coordinates.
    grid_size = double(settings.grid_size)
    sums = {
        "violation_count": "1",
        "lat_offsets": f"latitude - grid_row * {grid_size}",
        "lon_offsets": f"longitude - grid_col * {grid_size}",
        **filter_requested(_COUNT_EXPRS),
    }
    if "no_junction_share" in measures:
        sums["no_junction_count"] = f"int(junction_name <=> {text(NO_JUNCTION)})"
    return AggregationSpec(
        [*by, *CELL_KEY],
        sums,
        filter_requested(_DISTINCT_COUNT_COLUMNS),
        filter_requested(_MODE_COLUMNS),
    )


def finalize_cell_features(
    summary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive coordinates and shares from the sums of a ``build_cell_summary`` aggregation."""
    grid_size = double(settings.grid_size)
    derived_exprs = [
        f"grid_row * {grid_size} AS grid_lat",
        f"grid_col * {grid_size} AS grid_lon",
        f"grid_row * {grid_size} + lat_offsets / violation_count AS latitude",
        f"grid_col * {grid_size} + lon_offsets / violation_count AS longitude",
    ]
    if "no_junction_count" in summary.columns:
        derived_exprs.append("no_junction_count / violation_count AS no_junction_share")
    return summary.selectExpr("*", *derived_exprs)
