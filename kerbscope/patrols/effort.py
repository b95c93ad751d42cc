"""Ticket counts normalised by logged duty time, to tell quiet hours from unpatrolled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.cleaning.events import parse_time_column
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.ordering import order_groups
from kerbscope.settings import DEFAULTS, Settings

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
_DUTY_KEY = ("police_station", "device_id")
_HOUR_OF_DAY = f"pmod(at, {DAY_MICROS}) DIV {HOUR_MICROS}"
_CUMULATIVE_TICKET_COLUMNS = [f"tickets_{hour}" for hour in range(24)]


def duty_intervals(duties: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return duties with a device and a positive duration.

    Adds ``began`` and ``ended`` in epoch microseconds.
    """
    intervals = assign(
        duties,
        began=f"unix_micros({parse_time_column('started_at', settings)})",
        ended=f"unix_micros({parse_time_column('ended_at', settings)})",
    )
    return intervals.where("device_id IS NOT NULL AND ended > began")


def effort_by_hour(
    duties: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``duty_hours``, ``tickets`` and their ratio per duty-log station and UTC hour.

    Duty intervals are half-open, [start, end), and overlaps for the same device and station are
    merged. A ticket counts for every station its device was on duty for, regardless of the station
    recorded on the ticket.

    Duty time and tickets within an interval are both computed as the cumulative total at its end
    minus that at its start. This avoids range-joining tickets to duties or duplicating them per
    station, and lets a device that is skewed in both tables be spread across tasks.
    """
    boundaries = _with_cumulative_tickets(
        _merged_interval_boundaries(duty_intervals(duties, settings)), events
    )
    signed_sums = aggregate(
        assign(boundaries, own_hour=_HOUR_OF_DAY),
        ["police_station", "own_hour"],
        signs="sum(sign)",
        days=f"sum(sign * ((at - pmod(at, {DAY_MICROS})) DIV {DAY_MICROS}))",
        micros=f"sum(CAST(sign * pmod(at, {HOUR_MICROS}) AS DECIMAL(20, 0)))",
        tickets=f"array({', '.join(f'sum(sign * {name})' for name in _CUMULATIVE_TICKET_COLUMNS)})",
    )
    # At any timestamp, each hour of the day has elapsed once per full day since the epoch, and
    # possibly again, fully or partly, on the current day.
    whole_hours = "CAST(days + IF(hour < own_hour, signs, 0) AS DECIMAL(20, 0))"
    elapsed_micros = f"{whole_hours} * {HOUR_MICROS} + IF(hour = own_hour, micros, 0)"
    hourly = aggregate(
        assign(signed_sums, hour="explode(sequence(0, 23))"),
        ["police_station", "hour"],
        duty_hours=f"double(sum({elapsed_micros})) / {HOUR_MICROS}",
        tickets="sum(tickets[hour])",
    )
    return assign(hourly, tickets_per_hour="try_divide(tickets, duty_hours)")


def _merged_interval_boundaries(intervals: DataFrame) -> DataFrame:
    """Merge intervals per station and device, returning starts (``sign`` -1) and ends (1)."""
    endpoints = intervals.selectExpr(
        *_DUTY_KEY, "stack(2, began, 1, ended, -1) AS (at, step)"
    )
    deltas = materialise(aggregate(endpoints, [*_DUTY_KEY, "at"], net="sum(step)"))
    running = order_groups(deltas, _DUTY_KEY, ["at"], row_count(deltas)).running_sums(
        open="net"
    )
    signed = assign(running.result(), sign="int(open - net > 0) - int(open > 0)")
    return signed.where("sign != 0").select(*_DUTY_KEY, "at", "sign")


def _with_cumulative_tickets(boundaries: DataFrame, events: DataFrame) -> DataFrame:
    """Add the device's ticket count strictly before each boundary, one column per hour of day."""
    tickets = events.selectExpr(
        "source_order", "device_id", "unix_micros(created_datetime) AS at"
    )
    tickets = aggregate(
        tickets.dropna().distinct(), ["device_id", "at"], written="count(*)"
    )
    timeline = assign(boundaries, written="0L").unionByName(
        tickets, allowMissingColumns=True
    )
    timeline = materialise(assign(timeline, own_hour=_HOUR_OF_DAY))
    sums = {
        name: f"IF(own_hour = {hour}, written, 0)"
        for hour, name in enumerate(_CUMULATIVE_TICKET_COLUMNS)
    }
    order = ["at", "written", "police_station"]
    running = order_groups(
        timeline, ["device_id"], order, row_count(timeline)
    ).running_sums(**sums)
    return running.result().where("written = 0")
