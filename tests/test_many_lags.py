"""Test queries on tickets with more distinct validation lags than a single task may sort."""

from __future__ import annotations

import pytest

from kerbscope.catalog import get_named_queries
from kerbscope.session import TASK_ROWS_KEY, session_conf
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.lagging_city import NUM_TICKETS, write_city_dataset


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = write_city_dataset(spark, tmp_path_factory.mktemp("city"))

    def run_query(name, *columns):
        with session_conf(spark, {TASK_ROWS_KEY: str(NUM_TICKETS - 1)}):
            return collect_sorted_rows(
                get_named_queries()[name](spark, folder), *columns
            )

    return run_query


def test_clean_events_keeps_every_ticket(run):
    assert run("clean_events", "source_order") == [(n + 1,) for n in range(NUM_TICKETS)]


def test_clean_legacy_records_keeps_every_ticket(run):
    actual = run("clean_legacy_records", "source_order", "time_recovered")
    assert actual == [(n + 1, False) for n in range(NUM_TICKETS)]


def test_dashboard_headlines_report_exact_median_lag(run):
    actual = run(
        "dashboard_headlines", "parking_violation_events", "validation_lag_median_hours"
    )
    assert_rows_equal(actual, [(NUM_TICKETS, (NUM_TICKETS - 1) / 2 / 60)])


def test_publish_run_versions_reports_event_counts(run):
    actual = run(
        "publish_run_versions", "table_name", "after_run", "published_run", "row_count"
    )
    events = [row[1:] for row in actual if row[0] == "events"]
    assert events == [(1, 1, NUM_TICKETS), (2, 1, NUM_TICKETS), (3, 3, NUM_TICKETS + 1)]


def test_refresh_hotspot_ranking_updates_point_counts(run):
    assert run("refresh_hotspot_ranking", "point_count") == [(100,), (100,), (101,)]


def test_resume_stages_reuses_completed_tables(run):
    actual = run("resume_stages", "table_name", "written_by_run", "row_count")
    assert {
        ("events", 1, NUM_TICKETS),
        ("cells", 1, 12),
        ("ranked_hotspots", 2, 3),
    } <= set(actual)


def test_run_all_stages_reports_totals(run):
    actual = run(
        "run_all_stages", "raw_records", "parking_violation_events", "hotspot_count"
    )
    assert actual == [(NUM_TICKETS, NUM_TICKETS, 3)]


def test_saved_run_supports_what_if_query(run):
    actual = run("saved_run_what_if", "place", "point_count")
    assert actual == [(1, 100)] * 4 + [(2, 100)] * 4 + [(3, 100)]


def test_clean_csv_exports_keeps_every_record(run):
    assert run("clean_csv_exports", "record_no") == [
        (n + 1,) for n in range(NUM_TICKETS)
    ]
