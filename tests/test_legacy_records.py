"""Test parsing of label lists and timestamps from other export tools. All inputs are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from kerbscope.cleaning.events import clean_events, with_recovery_flags
from kerbscope.cleaning.queries import LEGACY_TIME_LAYOUTS
from kerbscope.functions.labels import is_python_list, parse_label_list
from kerbscope.functions.times import SPREADSHEET_LAYOUTS, parse_layouts
from kerbscope.operators.frames import assign
from kerbscope.settings import Settings
from tests.helpers import records, collect_sorted_rows, table

LEGACY_SETTINGS = Settings(python_lists=True, time_layouts=LEGACY_TIME_LAYOUTS)


def test_python_list_literals_are_parsed_only_when_enabled(spark):
    python_only_cases = {
        "['A',]": ["A"],
        """ [u'A', u" B\\/C " , ] """: ["A", "B/C"],
        "[None, 'A', True, False, -1.5e3, 7]": [
            "None",
            "A",
            "True",
            "False",
            "-1.5e3",
            "7",
        ],
        """["None, 5", 'say "u"', 2]""": ["None, 5", 'say "u"', "2"],
    }
    common_cases = {
        """["A", 'u']""": ["A", "u"],
        '["A,]"]': ["A,]"],
        "[]": [],
        None: [],
        **{text: [text] for text in ("['A', None", "[,]", "['A',,]", "[none]", "u'A'")},
    }
    input_df = table(
        spark, "x string", [(text,) for text in {**python_only_cases, **common_cases}]
    )
    result_df = assign(
        input_df,
        is_wider=is_python_list("x"),
        wide=parse_label_list("x", python_lists=True),
        strict=parse_label_list("x"),
    )
    assert {row.x: tuple(row[1:]) for row in result_df.collect()} == {
        **{
            text: (True, items, [text.strip()])
            for text, items in python_only_cases.items()
        },
        **{text: (False, items, items) for text, items in common_cases.items()},
    }


def test_layouts_parse_only_complete_and_valid_timestamps(spark):
    cases = {
        "2025-03-04 05:06": datetime(2025, 3, 4, 5, 6),
        "2025-03-04T05:06+05:30": datetime(2025, 3, 3, 23, 36),
        "04/03/2025 05:06:07": datetime(2025, 3, 4, 5, 6, 7),
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            ["31/02/2025 05:06", "04/03/2025 24:00", "4/3/2025 05:06", "05:06:07"]
        ),
        **dict.fromkeys(["04/03/2025 05:06Z", "04/03/2025 05:06\n"]),
        **dict.fromkeys(["04/03/0000 05:06", "2025-03-04"]),
    }
    input_df = table(spark, "x string", [(text,) for text in cases])
    result_df = assign(input_df, at=parse_layouts("x", LEGACY_TIME_LAYOUTS))
    assert dict(collect_sorted_rows(result_df)) == cases
    with pytest.raises(ValueError, match="needs YYYY"):
        parse_layouts("x", ["hh:mm"])


def test_deduplication_keeps_and_flags_earlier_recovered_record(spark):
    raw_df = records(
        spark,
        {"id": "A", "violation_type": "[u'NO PARKING',]"},
        {"id": "A"},
        {"validation_timestamp": "04/03/2025 05:06"},
        {"created_datetime": None},
    )
    events = clean_events(with_recovery_flags(raw_df, LEGACY_SETTINGS), LEGACY_SETTINGS)
    legacy_rows = collect_sorted_rows(
        events, "source_order", "label_recovered", "time_recovered"
    )
    assert legacy_rows == [(1, True, False), (3, False, True), (4, False, False)]
    strict_rows = collect_sorted_rows(
        clean_events(raw_df), "source_order", "validation_timestamp"
    )
    assert strict_rows == [(2, None), (3, None), (4, None)]


@pytest.mark.parametrize("query", ["clean_legacy_records"])
def test_legacy_cleaning_recovers_day_first_timestamps(ask, answers, query):
    expected = answers.rows(
        """SELECT source_order, violation, coalesce(e.created_datetime, created),
                  coalesce(e.validation_timestamp, validated),
                  coalesce(created, validated) IS NOT NULL
           FROM clean_events e JOIN (
               SELECT source_order, try_strptime(created_datetime, '%d/%m/%Y %H:%M') AS created,
                      try_strptime(validation_timestamp, '%d/%m/%Y %H:%M') AS validated
               FROM violation_records) USING (source_order)""",
        ["clean_events"],
    )
    time_columns = ("created_datetime", "validation_timestamp", "time_recovered")
    assert (
        collect_sorted_rows(ask(query), "source_order", "violation", *time_columns)
        == expected
    )
    assert any(row[-1] for row in expected)


def test_layouts_parse_month_names_unpadded_fields_and_twelve_hour_clock(spark):
    valid_cases = {
        "4 mARCH 2025 05:06:07": datetime(2025, 3, 4, 5, 6, 7),
        "Mar 9, 2025 2:30:00 AM": datetime(2025, 3, 9, 2, 30),
        "dec 31, 2025 12:00:01 am": datetime(2025, 12, 31, 0, 0, 1),
        "3/4/2025 12:06 Pm": datetime(2025, 3, 4, 12, 6),
        "11/04/2025 11:59 pm": datetime(2025, 11, 4, 23, 59),
        "29-FEB-2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-3-4 0:6:7": datetime(2025, 3, 4, 0, 6, 7),
    }
    invalid_inputs = [
        "29-FEB-2025 00:00:00",
        "4 Marsh 2025 05:06:07",
        "March 4, 2025 5:06:07 AM",
        "3/4/2025 0:06 am",
        "3/4/2025 13:06 pm",
        "13/4/2025 5:06 am",
        "2025-3-4 24:0:0",
        "2025-3-4 5:6:60",
        "2025-3-4 5:6:7\n",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    input_df = table(spark, "x string", [(text,) for text in expected])
    assert (
        dict(
            collect_sorted_rows(
                assign(input_df, at=parse_layouts("x", SPREADSHEET_LAYOUTS))
            )
        )
        == expected
    )
