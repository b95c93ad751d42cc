"""Approximate distinct vehicle and ticket counts from persistable, mergeable HLL sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions.times import month_of
from kerbscope.operators.frames import aggregate, assign
from kerbscope.operators.statistics import aggregate_grouping_sets
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.validation.response import STATION_LEVELS

# 2^14 registers per HyperLogLog sketch: at most 16 kB, with a standard error of 0.8%.
_REGISTER_BITS = 14

_DISTINCT_COUNT_COLUMNS = {"vehicles": "vehicle_number", "records": "id"}


def monthly_sketches(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the event count and ``vehicles`` and ``records`` sketches per station and month."""
    # Hash the values first because a sketch would ignore the empty string.
    sketch_exprs = {
        name: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    dated = assign(events, month=month_of("created_datetime", settings.time_zone))
    return aggregate(
        dated, ["police_station", "month"], violation_events="count(*)", **sketch_exprs
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per station and month, per station and overall."""
    estimate_exprs = {
        f"approx_{name}": f"coalesce(hll_sketch_estimate(hll_union_agg({name})), 0)"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    totals = aggregate_grouping_sets(
        sketches,
        STATION_LEVELS,
        violation_events="coalesce(sum(violation_events), 0)",
        **estimate_exprs,
    )
    return totals.select(
        "level", "police_station", "month", "violation_events", *estimate_exprs
    )
