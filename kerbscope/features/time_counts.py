"""Event counts by hour and weekday, showing enforcement coverage and its gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.features.fields import with_time_fields
from kerbscope.functions.numbers import percent
from kerbscope.functions.times import DAY_PARTS, date_of, hour_of
from kerbscope.operators.frames import aggregate, with_scalars
from kerbscope.settings import DEFAULTS, Settings

CITY_TIME_ZONE = "+05:30"

_HOURS_PER_WEEK = 7 * 24


def hour_histogram(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count events per hour of day, omitting null timestamps and hours with no events."""
    return _histogram(events, settings, "hour")


def weekday_histogram(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count events per weekday name, omitting null timestamps and days with no events."""
    return _histogram(events, settings, "day_of_week")


def _histogram(events: DataFrame, settings: Settings, column: str) -> DataFrame:
    counts = aggregate(
        with_time_fields(events, settings),
        [column],
        violation_events=f"count({column})",
    )
    return counts.where("violation_events > 0")


def compute_day_part_shares(cells: DataFrame) -> DataFrame:
    """Return a single row with the percentage of events in each part of the day.

    The denominator includes events with a null timestamp.
    """
    share_exprs = {
        f"{part}_share_pct": percent(f"sum({part}_count)", "sum(violation_count)")
        for part in DAY_PARTS
    }
    return aggregate(cells, **share_exprs)


def summarize_features(cells: DataFrame, offenders: DataFrame) -> DataFrame:
    """Return a single row with cell, vehicle and chronic offender counts and day-part shares."""
    vehicle_stats = aggregate(
        offenders,
        repeat_offender_rows="count(*)",
        chronic_offenders_5_plus="count_if(is_chronic_5_plus)",
        max_vehicle_records="max(violation_records)",
    )
    cell_stats = aggregate(cells, location_feature_rows="count(*)")
    return with_scalars(cell_stats, vehicle_stats, compute_day_part_shares(cells))


def count_by_hour_of_week(events: DataFrame, zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Count events and active days per station for all 168 hours of the week in ``zone``."""
    local_times = events.selectExpr(
        "police_station",
        f"{date_of('created_datetime', zone)} AS day",
        f"{hour_of('created_datetime', zone)} AS hour",
    )
    hourly_counts = aggregate(
        local_times, local_times.columns, events="count(day)"
    ).where("events > 0")
    slot_counts = aggregate(
        hourly_counts.selectExpr(
            "police_station", "weekday(day) * 24 + hour AS slot", "events"
        ),
        ["police_station", "slot"],
        figures="named_struct('events', sum(events), 'days', count(*))",
    )
    station_counts = aggregate(
        slot_counts,
        ["police_station"],
        total="sum(figures.events)",
        week="map_from_entries(collect_list(struct(slot, figures)))",
    )
    all_slots = station_counts.selectExpr(
        "*", f"explode(sequence(0, {_HOURS_PER_WEEK - 1})) AS slot"
    )
    count_expr = "coalesce(try_element_at(week, slot).events, 0)"
    return all_slots.selectExpr(
        "police_station",
        "int(slot DIV 24 + 1) AS weekday",
        "slot % 24 AS local_hour",
        f"{count_expr} AS violation_events",
        "coalesce(try_element_at(week, slot).days, 0) AS active_days",
        f"{percent(count_expr, 'total')} AS station_share_pct",
    )
