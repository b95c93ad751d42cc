"""Top-down forecast of daily events per grid cell.

Most cells have only a few tickets a month, far too few to fit a model per cell. Instead, the
citywide total is forecast per weekday and allocated by each cell's share of past events. Days are
weighted by exponential decay, with the half-life chosen on a holdout of the most recent days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY, with_cell_key, with_time_fields
from kerbscope.functions.literals import day
from kerbscope.operators.frames import (
    aggregate,
    assign,
    materialise,
    over,
    with_scalars,
)
from kerbscope.operators.joins import lookup_join
from kerbscope.settings import DEFAULTS, Settings

# Candidate half-lives, in days. The first is the fallback when there is too little history.
_HALF_LIVES = (56, 14, 28, 112, 448)

# Longer periods with no tickets citywide are treated as missing data rather than zero-event days.
_MAX_GAP_DAYS = 90


def forecast_cell_demand(
    events: DataFrame, start: date, days: int = 14, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``forecast_events`` for ``days`` days from ``start`` for each cell with prior events.

    The result also includes ``actual_events`` and ``baseline_events``, a seasonal naive baseline
    taken from the same weekday in the last week of the history.
    """
    cell_events = with_cell_key(with_time_fields(events, settings), settings)
    # Age 1 is the last day of the history; the days to forecast have age 0 and below.
    events_with_age = assign(cell_events, age=f"datediff({day(start)}, event_date)")
    daily_counts = materialise(
        aggregate(events_with_age, [*CELL_KEY, "age"], events="count(*)")
    )
    weight = _decay_weight(_select_half_life(daily_counts, days))

    city_daily = _city_calendar(daily_counts)
    weekday_levels = aggregate(
        assign(city_daily, slot="pmod(-age, 7)"),
        ["slot"],
        level=f"try_divide(sum(events * {weight}), sum({weight}))",
    )
    city_stats = aggregate(
        city_daily,
        city_mass=f"sum(events * {weight})",
        city_level=f"try_divide(sum(events * {weight}), sum({weight}))",
    )
    cell_stats = aggregate(
        daily_counts,
        CELL_KEY,
        mass=f"sum(events * {weight}) FILTER (WHERE age > 0)",
        by_age=f"""map_from_entries(
            collect_list(struct(age, events)) FILTER (WHERE age > {-days} AND age <= 7))""",
    )
    horizon = cell_stats.where("mass IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS ahead"
    )
    horizon = lookup_join(
        assign(horizon, slot="ahead % 7"), weekday_levels, ["slot"], "left", 7
    )
    return with_scalars(horizon, city_stats).selectExpr(
        *CELL_KEY,
        f"date_add({day(start)}, ahead) AS forecast_date",
        "coalesce(try_element_at(by_age, -ahead), 0) AS actual_events",
        "coalesce(try_element_at(by_age, 7 - slot), 0) AS baseline_events",
        """coalesce(try_divide(mass, city_mass) * coalesce(level, city_level), 0D)
           AS forecast_events""",
    )


def _city_calendar(daily_counts: DataFrame) -> DataFrame:
    """Return citywide event counts for each day of the history, zero-filling days with no events.

    Every ticket is counted, consistent with the per-cell weighted totals. Only the empty days in a
    long gap between two tickets, such as one caused by a clock reset, are excluded as unobserved.
    """
    active_days = aggregate(
        daily_counts.where("age > 0"), ["age"], events="sum(events)"
    )
    spans = assign(active_days, next_age=f"lag(age, 1, 0) {over((), ['age'])}")
    is_gap = f"next_age > 0 AND age - next_age > {_MAX_GAP_DAYS}"
    calendar = assign(
        spans, day=f"explode(sequence(IF({is_gap}, age, next_age + 1), age))"
    )
    return materialise(
        calendar.selectExpr("day AS age", "IF(day = age, events, 0) AS events")
    )


def _decay_weight(half_life: int) -> str:
    return f"pow(0.5D, age / {half_life})"


def _select_half_life(daily_counts: DataFrame, holdout_days: int) -> int:
    """Select the half-life whose earlier cell shares best predict the last ``holdout_days`` days."""
    weighted_sums = {
        f"mass_{half_life}": f"sum(IF(age > {holdout_days}, events * {_decay_weight(half_life)}, 0))"
        for half_life in _HALF_LIVES
    }
    cell_stats = aggregate(
        daily_counts.where("age > 0"),
        CELL_KEY,
        actual=f"sum(IF(age <= {holdout_days}, events, 0D))",
        **weighted_sums,
    )
    # Squared error of the shares, omitting the term that is constant across half-lives.
    error_exprs = {
        name: f"""try_divide(sum({name} * {name}), pow(sum({name}), 2))
                  - 2 * try_divide(sum({name} * actual), sum({name}) * sum(actual))"""
        for name in weighted_sums
    }
    errors = list(aggregate(cell_stats, **error_exprs).first())
    return _HALF_LIVES[0 if None in errors else errors.index(min(errors))]
