"""Estimate unrecorded daytime violations from the duty logs of the ticketing devices.

Unlike tickets, duty logs include patrols that found nothing. Each hotspot's event rate can
therefore be computed over its actual observed time and extrapolated to the unobserved hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions.times import DAY_PARTS
from kerbscope.hotspots.clustering import drop_noise
from kerbscope.operators.frames import (
    aggregate,
    assign,
    materialise,
    row_count,
    with_scalars,
)
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.ordering import order_groups
from kerbscope.operators.radius_join import variable_radius_join
from kerbscope.patrols.effort import DAY_MICROS, HOUR_MICROS, duty_intervals
from kerbscope.settings import DEFAULTS, Settings

_DAYTIME_START_MICROS = DAY_PARTS["daytime"][0] * HOUR_MICROS
_DAYTIME_LENGTH_MICROS = (
    DAY_PARTS["daytime"][1] + 1
) * HOUR_MICROS - _DAYTIME_START_MICROS
_DAY_NUMBER = f"int((at - pmod(at, {DAY_MICROS})) DIV {DAY_MICROS})"
_MICROS_SINCE_DAYTIME_START = f"(pmod(at, {DAY_MICROS}) - {_DAYTIME_START_MICROS})"

# Strength of the prior on a hotspot's rate, as a pseudo-count of events.
_DAY_PRIOR_EVENTS = 20
_NIGHT_PRIOR_EVENTS = 2


def estimate_unobserved_daytime_events(
    tagged_events: DataFrame,
    clustered_cells: DataFrame,
    duties: DataFrame,
    settings: Settings = DEFAULTS,
    holdout_every: int = 4,
) -> DataFrame:
    """Return each hotspot's observed daytime hours, hourly rate and estimated ``unseen_events``.

    Daytime is the UTC hours 9 to 17 of each date with an event. A duty covers every hotspot that
    has a cell within its radius, and overlapping duties count once. Days of the month divisible by
    ``holdout_every`` are held out of the rate, so it can be validated by comparing
    ``withheld_estimate`` with ``withheld_events``. The estimate assumes that unobserved hours are
    like observed ones, so it is biased upwards where patrols target the busiest times.
    """
    events = tagged_events.selectExpr(
        "cluster_id", "unix_micros(created_datetime) AS at"
    ).dropna()
    cells = drop_noise(clustered_cells).select("cluster_id", "latitude", "longitude")
    coverage = variable_radius_join(
        duty_intervals(duties, settings), cells, row_count(clustered_cells)
    )
    endpoints = coverage.selectExpr(
        "cluster_id", "stack(2, began, 1, ended, -1) AS (at, step)"
    )
    timeline = endpoints.union(assign(drop_noise(events), step="0"))
    timeline = aggregate(
        timeline, ["cluster_id", "at"], net="sum(step)", events="count_if(step = 0)"
    )
    timeline = materialise(timeline)

    calendar = _build_calendar(events, timeline, holdout_every)
    open_duties = order_groups(
        timeline, ["cluster_id"], ["at"], row_count(timeline)
    ).running_sums(open="net")
    exposure = _aggregate_exposure(
        lookup_join(assign(open_duties.result(), day=_DAY_NUMBER), calendar, ["day"])
    )
    hotspots = (
        cells.select("cluster_id")
        .distinct()
        .join(exposure, "cluster_id", "left")
        .fillna(0)
    )
    total_daytime = aggregate(
        calendar,
        all_hours=f"count_if(is_counted) * {_DAYTIME_LENGTH_MICROS / HOUR_MICROS}D",
    )
    return with_scalars(
        _with_posterior_rate(materialise(hotspots)), total_daytime
    ).selectExpr(
        "cluster_id",
        "watched_hours",
        "all_hours - watched_hours AS unwatched_hours",
        "watched_events",
        "withheld_hours",
        "withheld_events",
        "rate AS events_per_hour",
        "rate * (all_hours - watched_hours) AS unseen_events",
        "rate * withheld_hours AS withheld_estimate",
    )


def _build_calendar(
    events: DataFrame, timeline: DataFrame, holdout_every: int
) -> DataFrame:
    """Return each ``day`` in either table with inclusive running counts of event and holdout days."""
    days = events.selectExpr(f"{_DAY_NUMBER} AS day", "true AS has_event")
    days = days.union(timeline.selectExpr(_DAY_NUMBER, "false"))
    is_holdout = (
        f"any(has_event) AND day(date_from_unix_date(day)) % {holdout_every} = 0"
    )
    days = aggregate(days, ["day"], is_counted="any(has_event)", is_withheld=is_holdout)
    days = materialise(days)
    sum_exprs = {"counted_days": "int(is_counted)", "withheld_days": "int(is_withheld)"}
    return materialise(
        order_groups(days, [], ["day"], row_count(days))
        .running_sums(**sum_exprs)
        .result()
    )


def _aggregate_exposure(timeline: DataFrame) -> DataFrame:
    """Sum each hotspot's daytime and night-time hours and events while any duty was ``open``.

    Durations are differences in cumulative time between the end and start of each covered interval,
    where the cumulative time advances only during the hours of interest.
    """

    def sum_hours(cumulative_micros: str) -> str:
        sign = "int(open - net > 0) - int(open > 0)"
        return f"double(sum(CAST(({sign}) * ({cumulative_micros}) AS DECIMAL(20)))) / {HOUR_MICROS}"

    def sum_events(condition: str) -> str:
        return f"sum(IF(open > 0 AND {condition}, events, 0))"

    remaining_daytime = f"least(greatest({_DAYTIME_LENGTH_MICROS} - {_MICROS_SINCE_DAYTIME_START}, 0), {_DAYTIME_LENGTH_MICROS})"
    is_daytime = f"({_MICROS_SINCE_DAYTIME_START} >= 0 AND {_MICROS_SINCE_DAYTIME_START} < {_DAYTIME_LENGTH_MICROS})"
    return aggregate(
        timeline,
        ["cluster_id"],
        watched_hours=sum_hours(
            f"counted_days * {_DAYTIME_LENGTH_MICROS} - IF(is_counted, {remaining_daytime}, 0)"
        ),
        withheld_hours=sum_hours(
            f"withheld_days * {_DAYTIME_LENGTH_MICROS} - IF(is_withheld, {remaining_daytime}, 0)"
        ),
        night_hours=sum_hours(
            f"at - day * {_DAYTIME_LENGTH_MICROS} + {remaining_daytime}"
        ),
        watched_events=sum_events(is_daytime),
        withheld_events=sum_events(f"{is_daytime} AND is_withheld"),
        night_events=sum_events(f"NOT {is_daytime} AND NOT is_withheld"),
    )


def _with_posterior_rate(hotspots: DataFrame) -> DataFrame:
    """Add the daytime ``rate``, the mean of a gamma posterior.

    The prior is the hotspot's night-time rate, which has the most data, scaled by the day-to-night
    ratio. That ratio is weighted so that no single hotspot, such as one with a camera, dominates.
    """
    city_rate = aggregate(
        hotspots, by_night="(sum(night_events) + 1) / (sum(night_hours) + 1)"
    )
    training = assign(
        with_scalars(hotspots, city_rate),
        hours="watched_hours - withheld_hours",
        events="watched_events - withheld_events",
        usual=_smoothed_rate(
            "night_events", "night_hours", "by_night", _NIGHT_PRIOR_EVENTS
        ),
    )
    weight = f"1 / (1 + hours * usual / {_DAY_PRIOR_EVENTS})"
    ratio = f"(sum({weight} * events) + 1) / (sum({weight} * hours * usual) + 1)"
    rate = _smoothed_rate("events", "hours", "day_ratio * usual", _DAY_PRIOR_EVENTS)
    return assign(
        with_scalars(training, aggregate(training, day_ratio=ratio)), rate=rate
    )


def _smoothed_rate(
    events_col: str, hours_col: str, prior_rate: str, prior_events: int
) -> str:
    return f"({events_col} + {prior_events}) / ({hours_col} + {prior_events} / ({prior_rate}))"
