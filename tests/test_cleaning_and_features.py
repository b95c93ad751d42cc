"""Test cleaning, profiling, cell features and offender reports on hand-written tickets."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, datetime, timezone

from kerbscope.cleaning import profiles
from kerbscope.cleaning.events import clean_events, get_rejected_records
from kerbscope.features import positions, time_counts
from kerbscope.features.cells import compute_cell_features
from kerbscope.offenders import plates, vehicles
from kerbscope.settings import DEFAULTS
from kerbscope.sources.schema import with_source_columns
from kerbscope.validation.backlog import validation_backlog
from kerbscope.validation.response import response_profile, station_response_report
from tests.helpers import assert_rows_equal, records, collect_sorted_rows, table


def at(hour, day=3):
    return f"2025-03-{day:02d} {hour:02d}:00:00"


def test_filters_by_bounding_box_before_deduplicating(spark):
    raw_df = records(
        spark, *({"id": "A", "latitude": lat} for lat in (28.6, 13.0, 13.1))
    )
    assert collect_sorted_rows(clean_events(raw_df), "source_order", "latitude") == [
        (2, 13.0)
    ]


def test_every_record_yields_event_or_rejection_reason(spark):
    raw_df = records(
        spark,
        {"id": None, "created_datetime": "not recorded"},
        {"id": None},
        {
            "id": None,
            "violation_type": '["NO PARKING", "DOUBLE PARKING", "DOUBLE PARKING"]',
        },
        {"violation_type": "[]", "latitude": None},
        {"violation_type": '["no parking"]'},
        {"longitude": math.nan},
        {"latitude": 0.0, "violation_type": '["NO PARKING","NO PARKING","NO HELMET"]'},
    )
    events_df = clean_events(raw_df)
    assert collect_sorted_rows(events_df, "source_order", "violation") == [
        (1, "NO PARKING"),
        (3, "DOUBLE PARKING"),
    ]
    assert collect_sorted_rows(
        get_rejected_records(raw_df), "source_order", "reason"
    ) == [
        (2, "repeat"),
        (4, "no_label"),
        (5, "no_parking_label"),
        (6, "no_position"),
        (7, "outside_box"),
    ]
    created_at = datetime(2025, 3, 3, 10)
    assert_rows_equal(
        collect_sorted_rows(profiles.profile_dataset(raw_df, events_df)),
        [(7, 100 / 7, 100 / 7, 2, 0, 1, created_at, created_at, 3)],
    )
    assert collect_sorted_rows(profiles.label_inventory(raw_df))[:2] == [
        (None, 1, 1, False),
        ("DOUBLE PARKING", 2, 1, True),
    ]


def test_reports_schema_drift_and_still_cleans_records(spark):
    schema = """source_order long, id int, latitude string, longitude float,
                violation_type array<string>"""
    row = (
        1,
        7,
        "13.0",
        77.5,
        [" NO PARKING"],
        datetime(2025, 3, 3, 10, tzinfo=timezone.utc),
        "x",
    )
    raw_df = table(
        spark, f"{schema}, created_datetime timestamp, `odd name` string", [row]
    )
    report = profiles.build_schema_report(raw_df.drop("source_order")).first()
    assert (report.columns_match_expected, report.extra_columns) == (
        False,
        ["odd name"],
    )
    assert report.missing_columns[:2] == ["location", "vehicle_number"]
    events_df = clean_events(with_source_columns(raw_df))
    assert collect_sorted_rows(events_df, "id", "violation", "created_datetime") == [
        ("7", "NO PARKING", datetime(2025, 3, 3, 10))
    ]


def test_keeps_negative_lags_and_counts_unparseable_timestamps_as_present(spark):
    timestamps = [*map(at, (9, 12, 13, 20)), "soon"]
    raw_df = records(
        spark, *({"validation_timestamp": ts} for ts in timestamps), *[{}] * 5
    )
    assert collect_sorted_rows(response_profile(raw_df)) == [
        (0.0, 0.0, 50.0, 0.0, 4, 2.5, 3.5)
    ]


def test_response_reports_return_one_row_for_empty_input(spark):
    assert collect_sorted_rows(response_profile(records(spark))) == [
        (None, None, None, None, 0, None, None)
    ]
    assert collect_sorted_rows(
        station_response_report(records(spark)), "level", "record_rows"
    ) == [("city", 0)]


def test_validation_backlog_is_never_negative(spark):
    raw_df = records(
        spark,
        {"validation_timestamp": at(0, day=1)},
        {"validation_timestamp": at(0, day=5)},
        {"id": "open"},
        {"id": "open", "validation_timestamp": at(0, day=4)},
    )
    assert collect_sorted_rows(validation_backlog(raw_df)) == [
        (None, date(2025, 3, 3), 3, 1, 2),
        (None, date(2025, 3, 5), 0, 1, 1),
    ]


def test_cell_features_ignore_nulls_and_break_ties(spark):
    raw_df = records(
        spark,
        *(
            {"created_datetime": at(hour), "junction_name": "No Junction"}
            for hour in (5, 5)
        ),
        *({"created_datetime": at(2, day), "vehicle_number": "v1"} for day in (3, 4)),
        *[
            dict(
                created_datetime=None,
                vehicle_number=None,
                violation_type="DOUBLE PARKING",
            )
        ]
        * 4,
        {"latitude": 13.1, "created_datetime": None},
    )
    busy_cell, null_time_cell = (
        compute_cell_features(clean_events(raw_df)).orderBy("grid_row").collect()
    )
    assert busy_cell[4:] == (
        13.0,
        77.5,
        8,
        8,
        2,
        2,
        0,
        0.25,
        0,
        4,
        0,
        "DOUBLE PARKING",
        2,
    )
    assert (null_time_cell.distinct_days, null_time_cell.peak_hour) == (0, None)


def test_histograms_exclude_null_timestamps_and_respect_time_zone(spark):
    events_df = clean_events(
        records(spark, {"created_datetime": at(20)}, {"created_datetime": None})
    )
    kolkata_settings = replace(DEFAULTS, time_zone="Asia/Kolkata")
    assert collect_sorted_rows(time_counts.hour_histogram(events_df)) == [(20, 1)]
    assert collect_sorted_rows(
        time_counts.weekday_histogram(events_df, kolkata_settings)
    ) == [("Tuesday", 1)]
    hour_of_week_df = time_counts.count_by_hour_of_week(events_df)
    assert hour_of_week_df.count() == 168
    assert collect_sorted_rows(hour_of_week_df.where("violation_events > 0")) == [
        (None, 2, 1, 1, 1, 100.0)
    ]


def test_point_spacing_is_null_for_single_position(spark):
    assert collect_sorted_rows(
        positions.compute_point_spacing(clean_events(records(spark, {}, {})))
    ) == [(1, 13.0, 77.5, 2, None, None)]


def test_repeat_offenders_counts_tickets_and_lists_three_vehicle_types(spark):
    two_violations = '["NO PARKING", "DOUBLE PARKING"]'
    raw_df = records(
        spark,
        *(
            {"vehicle_type": vehicle_type, "violation_type": two_violations}
            for vehicle_type in ("VAN", "CAR", "BUS", "AUTO", None)
        ),
        {"vehicle_number": "V2", "id": None},
        {"vehicle_number": None},
    )
    offenders_df = vehicles.repeat_offenders(clean_events(raw_df)).drop(
        "first_seen", "last_seen"
    )
    assert collect_sorted_rows(offenders_df) == [
        ("V1", 5, "AUTO, BUS, CAR", True),
        ("V2", 0, "", False),
    ]
    assert collect_sorted_rows(
        vehicles.top_offenders(offenders_df, 1), "place", "vehicle_number"
    ) == [(1, "V1")]


def test_corrections_reassign_individual_tickets_but_link_plates_transitively(spark):
    raw_df = records(
        spark,
        {"updated_vehicle_number": "V2"},
        {"validation_status": "rejected"},
        {"vehicle_number": "V2", "updated_vehicle_number": "V3"},
        {"vehicle_number": "V4", "updated_vehicle_number": "V4"},
    )
    assert collect_sorted_rows(vehicles.validated_offenders(clean_events(raw_df))) == [
        ("V2", 1, 1, False, 1),
        ("V3", 1, 1, False, 0),
        ("V4", 1, 0, False, 1),
    ]
    assert collect_sorted_rows(plates.linked_plates(raw_df)) == [
        (plate, "V1", 3, 3, False) for plate in ("V1", "V2", "V3")
    ]


def test_plate_with_many_vehicle_types_lists_three_and_counts_all_tickets(spark):
    vehicle_types = [None, "b", "É", "B", "B", *(f"kind {i}" for i in range(20)), "a"]
    tickets = [
        {"vehicle_type": vehicle_type, "created_datetime": at(12)}
        for vehicle_type in vehicle_types
    ]
    tickets[0]["created_datetime"], tickets[2]["created_datetime"] = at(1), at(23)
    raw_df = records(
        spark, *tickets, {"vehicle_number": "V2", "id": None, "created_datetime": None}
    )
    assert collect_sorted_rows(vehicles.repeat_offenders(clean_events(raw_df))) == [
        ("V1", 26, datetime(2025, 3, 3, 1), datetime(2025, 3, 3, 23), "B, a, b", True),
        ("V2", 0, None, None, "", False),
    ]
