"""Space-time hotspot significance testing with the Getis-Ord statistic.

Clustering counts each cell once, regardless of its event count. The Getis-Ord statistic uses the
counts: it measures how many standard deviations the event count around a cell and week lies above
the expected count for that many bins under a uniform distribution (Ord and Getis, "Local spatial
autocorrelation statistics", 1995). Events are aggregated per bin first, so the data size in all
later steps is bounded by the number of cells and weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY, with_cell_key
from kerbscope.functions.literals import double
from kerbscope.functions.times import date_of
from kerbscope.operators.frames import (
    aggregate,
    assign,
    materialise,
    row_count,
    with_scalars,
)
from kerbscope.settings import DEFAULTS, Settings

_BIN_KEY = [*CELL_KEY, "week"]

# The Unix epoch is a Thursday, three days after the Monday that starts week 0.
_EPOCH_WEEKDAY = 3


def compute_space_time_significance(
    events: DataFrame, settings: Settings = DEFAULTS, z_threshold: float = 1.96
) -> DataFrame:
    """Compute the ``z_score`` of every cell for each week with at least one event citywide.

    A bin's neighbourhood is all bins within one cell and one week, including itself. The score is
    null if all bins have equal counts or the neighbourhood covers every bin. Events with a null
    timestamp are not counted in any week, but their cells still get bins.
    """
    epoch_day = f"unix_date({date_of('created_datetime', settings.time_zone)})"
    binned = assign(
        with_cell_key(events, settings),
        week=f"int(floor(({epoch_day} + {_EPOCH_WEEKDAY}) / 7))",
    )
    counts = materialise(aggregate(binned, _BIN_KEY, events="count(*)"))
    weekly_counts = counts.where("week IS NOT NULL")

    cells = materialise(_with_neighbour_count(counts, CELL_KEY, "near_cells"))
    weeks = materialise(_with_neighbour_count(weekly_counts, ["week"], "near_weeks"))
    calendar = aggregate(weeks, calendar="collect_list(struct(week, near_weeks))")
    bins = with_scalars(cells, calendar).selectExpr(*cells.columns, "inline(calendar)")
    neighbourhood_sums = aggregate(
        _explode_neighbourhood(weekly_counts, _BIN_KEY),
        _BIN_KEY,
        own="sum(IF(is_own, events, 0))",
        near="sum(events)",
    )
    bins = bins.join(neighbourhood_sums, _BIN_KEY, "left").selectExpr(
        *CELL_KEY,
        f"date_from_unix_date(7 * week - {_EPOCH_WEEKDAY}) AS week_start",
        "coalesce(own, 0) AS violation_events",
        "int(near_cells * near_weeks) AS neighbour_bins",
        "coalesce(near, 0) AS neighbour_events",
    )

    num_bins = row_count(cells) * row_count(weeks)
    # Use exact integer arithmetic so the variance is exactly 0 when all bins are equal.
    total = "CAST(sum(events) AS DECIMAL(18))"
    sum_squares = "sum(CAST(events AS DECIMAL(14)) * events)"
    moments = aggregate(
        weekly_counts,
        mean=f"try_divide(sum(events), {num_bins})",
        deviation=f"try_divide(sqrt({sum_squares} * {num_bins} - {total} * {total}), {num_bins})",
    )
    std_error = f"deviation * sqrt(try_divide(neighbour_bins * ({num_bins}D - neighbour_bins), {num_bins - 1}))"
    scored = with_scalars(bins, moments).selectExpr(
        *bins.columns,
        f"try_divide(neighbour_events - mean * neighbour_bins, {std_error}) AS z_score",
    )
    return assign(scored, is_hot=f"coalesce(z_score > {double(z_threshold)}, false)")


def _explode_neighbourhood(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Replicate each row at offsets -1, 0 and 1 on every axis; ``is_own`` marks the original."""
    for axis in axes:
        df = assign(df, **{f"{axis}_step": "explode(array(-1, 0, 1))"})
    shifted_axes = {axis: f"{axis} + {axis}_step" for axis in axes}
    return assign(
        df, **shifted_axes, is_own=" AND ".join(f"{axis}_step = 0" for axis in axes)
    )


def _with_neighbour_count(
    df: DataFrame, axes: Sequence[str], output_col: str
) -> DataFrame:
    """Return each distinct position with its neighbour count, including itself."""
    positions = _explode_neighbourhood(df.select(*axes).distinct(), axes)
    counts = aggregate(
        positions, axes, is_real="any(is_own)", **{output_col: "count(*)"}
    )
    return counts.where("is_real").drop("is_real")
