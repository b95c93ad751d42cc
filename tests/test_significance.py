"""Check the Getis-Ord statistic against hand-computed values for a few bins."""

from __future__ import annotations

import math
from datetime import date

from kerbscope.cleaning.events import clean_events
from kerbscope.hotspots.significance import compute_space_time_significance
from tests.helpers import assert_rows_equal, records, collect_sorted_rows


def collect_significance_scores(spark, *tickets):
    return collect_sorted_rows(
        compute_space_time_significance(clean_events(records(spark, *tickets))).drop(
            "grid_col"
        )
    )


def test_high_count_bin_is_significant_and_null_timestamp_event_only_adds_its_cell(
    spark,
):
    sunday_ticket, later_ticket = (
        {"created_datetime": f"2025-03-{day} 23:59:59"} for day in ("09", "17")
    )
    null_time_tickets = [
        {"latitude": lat, "created_datetime": None} for lat in (12.9, 12.9015)
    ]
    # The six bins have event counts 9, 1, 0, 0, 0 and 0; the two weeks are not adjacent.
    mean = 10 / 6
    stddev = math.sqrt(82 / 6 - (10 / 6) ** 2)
    empty_bin = (0, 2, 0, -2 * mean / (stddev * math.sqrt(2 * 4 / 5)), False)
    weeks = date(2025, 3, 3), date(2025, 3, 17)
    expected = [
        *((grid_row, week, *empty_bin) for grid_row in (8600, 8601) for week in weeks),
        (8667, weeks[0], 9, 1, 9, (9 - mean) / stddev, True),
        (8667, weeks[1], 1, 1, 1, (1 - mean) / stddev, False),
    ]
    assert_rows_equal(
        collect_significance_scores(
            spark, *[sunday_ticket] * 9, later_ticket, *null_time_tickets
        ),
        expected,
    )


def test_zero_variance_gives_null_scores_and_null_timestamps_give_no_bins(spark):
    assert [
        row[-2:] for row in collect_significance_scores(spark, {}, {"latitude": 12.8})
    ] == [(None, False)] * 2
    assert [row[-2:] for row in collect_significance_scores(spark, {})] == [
        (None, False)
    ]
    assert collect_significance_scores(spark, {"created_datetime": None}) == []
