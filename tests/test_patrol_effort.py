"""Test duty time and ticket counts by station and hour against a minute-by-minute reference."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from kerbscope.cleaning.events import clean_events
from kerbscope.patrols.effort import effort_by_hour
from tests.helpers import assert_rows_equal, records, collect_sorted_rows, table

DUTY_SCHEMA = (
    "police_station string, device_id string, started_at string, ended_at string"
)


def timestamp_at_minute(minute):
    return str(datetime(2025, 3, 1) + timedelta(minutes=minute))


def test_effort_by_hour_handles_device_with_overlapping_station_duties(
    spark, either_plan
):
    # With 20-minute steps, many tickets fall exactly on the start or end of a duty interval.
    rng = random.Random(1)
    minutes = range(0, 3 * 24 * 60, 20)
    stations = [None, *"ABCDEFG"]
    devices = ["busy"] * 4 + ["calm"]
    duties = [
        (station, rng.choice(devices), *sorted(rng.sample(minutes, 2)))
        for station in stations * 3
    ]
    tickets = [
        (rng.choice([*devices, "unlogged"]), rng.choice(minutes)) for _ in range(60)
    ]
    tickets += [
        (device, bound) for _, device, *bounds in duties[:10] for bound in bounds * 2
    ]

    on_duty = {
        (*key, minute) for *key, start, end in duties for minute in range(start, end)
    }
    duty_minutes = Counter(
        (station, minute // 60 % 24) for station, _, minute in on_duty
    )
    ticket_counts = Counter(
        (station, minute // 60 % 24)
        for device, minute in tickets
        for station in stations
        if (station, device, minute) in on_duty
    )
    slots = [(station, hour) for station in stations for hour in range(24)]

    duty_rows = [
        (*key, timestamp_at_minute(start), timestamp_at_minute(end))
        for *key, start, end in duties
    ]
    raw_records = (
        {"device_id": device, "created_datetime": timestamp_at_minute(minute)}
        for device, minute in tickets
    )
    result_df = effort_by_hour(
        table(spark, DUTY_SCHEMA, duty_rows), clean_events(records(spark, *raw_records))
    )
    assert_rows_equal(
        collect_sorted_rows(
            result_df, "police_station", "hour", "duty_hours", "tickets"
        ),
        [(*slot, duty_minutes[slot] / 60, ticket_counts[slot]) for slot in slots],
    )
