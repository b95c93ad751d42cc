"""Incremental refresh of summary tables from an append-only events table."""

from __future__ import annotations

from dataclasses import replace
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbscope.features.cells import (
    build_cell_summary,
    finalize_cell_features,
    with_cell_inputs,
)
from kerbscope.features.fields import CELL_KEY
from kerbscope.functions.geo import cell_id
from kerbscope.functions.times import date_of
from kerbscope.operators.frames import aggregate, assign, materialise
from kerbscope.operators.summaries import AggregationSpec
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.layered_table import LayeredTable

_MAX_TIME_RANGES = 8

# A map tile is 64 x 64 cells, about 10 km per side.
_TILE_ID = cell_id("shiftright(grid_row, 6)", "shiftright(grid_col, 6)")


def refresh_summary(
    target: LayeredTable,
    source: LayeredTable,
    spec: AggregationSpec,
    time_key: str | None = None,
) -> None:
    """Upsert the summary rows affected by layers added to ``source`` since the last refresh.

    The new ``target`` layer is numbered after the last source layer it covers, so a repeated or
    interrupted refresh never double-counts.

    If one of the grouping keys is a timestamp, pass it as ``time_key``. Layers are then sorted by
    it, and reads of earlier layers are pruned to the days that have new rows.
    """
    processed_layer = target.last_layer()
    latest_layer = source.last_layer()
    if processed_layer == latest_layer:
        return
    if processed_layer is None:
        changed = spec.of(source.read(latest_layer))
    else:
        new_rows = source.added(processed_layer, latest_layer)
        time_filter = (
            _build_time_range_filter(new_rows, time_key) if time_key else "true"
        )
        history = source.read(processed_layer).where(time_filter)
        changed = spec.updated(target.lookup(new_rows, time_filter), history, new_rows)
    target.write(
        changed.sortWithinPartitions(time_key) if time_key else changed, latest_layer
    )


def _build_time_range_filter(df: DataFrame, timestamp_col: str) -> str:
    """Build a predicate of a few time ranges covering ``df``, suitable for Parquet pushdown."""
    days = sorted(
        aggregate(df, days=f"collect_set(unix_date({date_of(timestamp_col)}))")
        .first()
        .days
    )
    if not days:
        return "false"
    widest_gaps = nlargest(
        _MAX_TIME_RANGES - 1, pairwise(days), key=lambda gap: gap[1] - gap[0]
    )
    endpoints = [days[0], *chain(*sorted(widest_gaps)), days[-1]]
    return " OR ".join(
        f"{timestamp_col} >= timestamp_seconds({first_day * 86400})"
        f" AND {timestamp_col} < timestamp_seconds({(last_day + 1) * 86400})"
        for first_day, last_day in zip(endpoints[::2], endpoints[1::2])
    )


def open_cell_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open the grid cell table maintained by ``refresh_cells``."""
    return LayeredTable(spark, path, CELL_KEY)


def refresh_cells(
    cells: LayeredTable, events: LayeredTable, settings: Settings = DEFAULTS
) -> None:
    """Refresh the cell features, writing only the cells that have new events.

    Each event is read once to compute partial aggregates. These are stored alongside the cells,
    partitioned by map tile, and a refresh reads only the affected tiles. ``added_events`` counts a
    cell's events from deliveries after the initial load, and ``is_new_cell`` is true if it has no
    other events.
    """
    processed_layer = cells.last_layer()
    latest_layer = events.last_layer()
    if processed_layer == latest_layer:
        return
    base_spec = build_cell_summary(settings)
    extra_sums = {"added_events": "int(delivery_no IS NOT NULL)"}
    spec = replace(base_spec, sums={**base_spec.sums, **extra_sums})
    partials = LayeredTable(
        cells.spark, f"{cells.path}/_tallies", partition_by=["tile"]
    )
    if (partials_layer := partials.last_layer()) != latest_layer:
        new_events = (
            events.read(latest_layer)
            if partials_layer is None
            else events.added(partials_layer, latest_layer)
        )
        partials.write(
            assign(spec.tally(with_cell_inputs(new_events, settings)), tile=_TILE_ID),
            latest_layer,
        )

    if processed_layer is None:
        changed = spec.of_tallies(partials.read(latest_layer))
    else:
        new_partials = materialise(partials.added(processed_layer, latest_layer))
        # Safe to collect: the city bounding box limits this to 49 tiles with the default settings.
        affected_tiles = (
            aggregate(new_partials, tiles="collect_set(tile)").first().tiles
        )
        existing_partials = partials.read(processed_layer).where(
            F.col("tile").isin(affected_tiles)
        )
        changed = spec.updated_from_tallies(
            cells.lookup(new_partials), existing_partials, new_partials
        )
    cell_features = finalize_cell_features(changed, settings)
    cells.write(
        assign(cell_features, is_new_cell="added_events = violation_count"),
        latest_layer,
    )
