"""Edge-case tests for the scalar functions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from kerbscope.functions import geo, labels, literals, numbers, times
from kerbscope.settings import Box, Settings, Weights
from tests.helpers import assert_rows_equal, haversine, collect_sorted_rows, table


def assert_expression_values(spark, expression, data_type, cases):
    """Assert that a SQL expression over column ``x`` returns the expected value for each input."""
    input_df = table(
        spark, f"n int, x {data_type}", enumerate(value for value, _ in cases)
    )
    actual = collect_sorted_rows(input_df.selectExpr("n", f"{expression} AS result"))
    assert_rows_equal(actual, [(n, expected) for n, (_, expected) in enumerate(cases)])


def test_parse_label_list_handles_all_formats(spark):
    # The malformed values are synthetic.
    cases = [
        (None, []),
        (" \t\xa0", []),
        ("[]", []),
        ('["A","B C"]', ["A", "B C"]),
        ('["A"," B "]', ["A", "B"]),
        ("\N{EM SPACE}['A', 'B']\n", ["A", "B"]),
        ('["A","A"]', ["A", "A"]),
        ('["A, B"]', ["A, B"]),
        ('["A\\/B"]', ["A/B"]),
        ('["A\\",\\"B"]', ['A","B']),
        ('["\xa0A\\t"]', ["A"]),
        ('[""]', [""]),
        (" A ", ["A"]),
        ("A, B", ["A, B"]),
        ('"A"', ['"A"']),
        ('{"a":1}', ['{"a":1}']),
        ("('A','B')", ["('A','B')"]),
        ('["A","B', ['["A","B']),
        ('["A", B]', ['["A", B]']),
    ]
    assert_expression_values(spark, labels.parse_label_list("x"), "string", cases)


def test_label_membership_is_exact_and_never_null(spark):
    assert_expression_values(
        spark,
        labels.is_one_of("x", ["A", "it's"]),
        "string",
        [("it's", True), ("a", False), (None, False)],
    )
    assert_expression_values(spark, labels.is_one_of("x", []), "string", [("A", False)])


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${spark.master}", "line\nbreak", "é 🚗", ""]
)
def test_string_literals_round_trip_special_characters(spark, value):
    assert spark.sql(f"SELECT {literals.text(value)}").first()[0] == value


def test_timestamps_are_parsed_as_utc_instants(spark):
    noon = datetime(2025, 3, 9, 12)
    valid_inputs = [
        "2025-03-09 12:00:00",
        "2025-03-09T12:00:00Z",
        "2025-03-09 17:30:00+05:30",
        "2025-03-09 04:00:00-08",
    ]
    invalid_inputs = [
        None,
        "",
        "10:00:00",
        "2025-03-09",
        "17/04/2025 06:12",
        " 2025-03-09 12:00:00",
        "2025-03-09 12:00:00\n",
        "2025-03-09 12:00:00+0530",
        "2025-02-30 00:00:00",
        "2025-03-09 24:00:00",
        "0000-01-01 00:00:00",
    ]
    cases = [
        *((value, noon) for value in valid_inputs),
        *((value, None) for value in invalid_inputs),
        ("2025-03-09 12:00:00.1234569+00", noon.replace(microsecond=123456)),
        ("2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30)),
    ]
    assert_expression_values(spark, times.parse_timestamp("x"), "string", cases)


@pytest.mark.parametrize(
    ("zone", "day", "hour", "start"),
    [
        ("UTC", date(2025, 3, 31), 20, datetime(2025, 3, 31, 20)),
        ("+05:30", date(2025, 4, 1), 1, datetime(2025, 3, 31, 19, 30)),
    ],
)
def test_calendar_fields_use_given_time_zone(spark, zone, day, hour, start):
    timestamp_expr = times.parse_timestamp("x")
    value = "2025-03-31 20:10:00Z"
    expected_by_func = {
        times.date_of: day,
        times.month_of: day.replace(day=1),
        times.hour_of: hour,
        times.hour_start: start,
    }
    for func, expected in expected_by_func.items():
        assert_expression_values(
            spark,
            func(timestamp_expr, zone),
            "string",
            [(value, expected), (None, None)],
        )


def test_calendar_fields_before_1970(spark):
    timestamp_expr = times.parse_timestamp("x")
    value = "1969-12-31 23:59:59.5"
    assert_expression_values(
        spark, times.hour_of(timestamp_expr), "string", [(value, 23)]
    )
    assert_expression_values(
        spark,
        times.weekday_name(times.date_of(timestamp_expr)),
        "string",
        [(value, "Wednesday")],
    )


def test_day_parts_exclude_hours_8_and_18(spark):
    day_part_exprs = ", ".join(
        f"IF({times.in_day_part('x', part)}, '{part}', '')" for part in times.DAY_PARTS
    )
    cases = [
        (7, "overnight"),
        (8, ""),
        (9, "daytime"),
        (17, "daytime"),
        (18, ""),
        (19, "evening"),
        (None, ""),
    ]
    assert_expression_values(spark, f"concat({day_part_exprs})", "int", cases)


def test_grid_index_rounds_half_to_even(spark):
    assert_expression_values(
        spark,
        geo.grid_index("x", 1),
        "double",
        [(2.5, 2), (3.5, 4), (-2.5, -2), (None, None)],
    )


def test_cell_ids_sort_by_row_then_column(spark):
    cells = [(row, col) for row in (-2, -1, 0, 1) for col in (-120000, -1, 0, 120000)]
    cell_ids_df = table(spark, "grid_row long, grid_col long", cells).selectExpr(
        f"{geo.cell_id()} AS id", "*"
    )
    assert [row[1:] for row in collect_sorted_rows(cell_ids_df)] == cells


def test_bounding_box_is_inclusive(spark):
    cases = [
        (12.7, True),
        (13.2, True),
        (13.2001, False),
        (math.nan, False),
        (None, None),
    ]
    assert_expression_values(spark, geo.in_box(Box(), "x", "77.5D"), "double", cases)


def test_haversine_from_identical_to_antipodal_points(spark):
    pairs = [
        ((13.0, 77.5), (13.0, 77.5)),
        ((13.0, 77.5), (13.1, 77.6)),
        ((0.0, 179.9), (0.0, -179.9)),
    ]
    cases = [([*a, *b], haversine(a, b)) for a, b in pairs]
    cases += [
        ([0.0, 0.0, 0.0, 180.0], math.pi * geo.EARTH_RADIUS_KM),
        ([None, 0.0, 0.0, 0.0], None),
    ]
    assert_expression_values(
        spark, geo.haversine_km("x[0]", "x[1]", "x[2]", "x[3]"), "array<double>", cases
    )


def test_parse_number_accepts_only_decimal_strings(spark):
    cases = [
        ("12.5", 12.5),
        ("-.5e1", -5.0),
        ("north", None),
        ("inf", None),
        ("12d", None),
        ("12,5", None),
    ]
    assert_expression_values(spark, numbers.parse_number("x"), "string", cases)


def test_settings_load_from_partial_dict_and_are_validated():
    settings = Settings.from_dict(
        {"top_k": 5, "labels": ["A"], "weights": {"density": 1.0}}
    )
    assert settings == Settings(top_k=5, labels=("A",), weights=Weights(density=1.0))
    with pytest.raises(ValueError, match="units"):
        Settings(units=0)
    with pytest.raises(ValueError, match="empty"):
        Box(min_lat=14.0)
