"""The monthly events and record versions share a single duplicate-ticket detection pass."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kerbscope.cleaning.events import clean_events
from kerbscope.incremental import merges
from kerbscope.incremental.restating import RestatedEvents
from kerbscope.settings import DEFAULTS
from tests.helpers import records, collect_sorted_rows, updates
from tests.job_counters import collect_job_metrics

FIRST, SECOND = DEFAULTS.labels[:2]


def make_label_fields(*labels):
    return {"violation_type": json.dumps(labels)}


def test_initial_load_scans_for_duplicates_once(spark, tmp_path):
    ticket_count, path = 200, str(tmp_path / "in")
    records(spark, *[{}] * (ticket_count - 1), {"id": "T1"}).write.parquet(path)
    store = RestatedEvents(spark, str(tmp_path / "store"))
    metrics = collect_job_metrics(spark, lambda: store.load(spark.read.parquet(path)))
    # Four scans of the records, plus five narrow-column scans for the two indexes.
    assert 0 < metrics["rows_read"] <= 9 * ticket_count


def test_edge_case_tickets_follow_cleaning_rules_on_load_and_correction(
    spark, tmp_path
):
    later_fields = {"modified_datetime": "2025-08-01 00:00:00"}
    raw_df = records(
        spark,
        {"id": "label twice", **make_label_fields(FIRST, FIRST, SECOND)},
        {"id": "copied", "latitude": 0.0, **make_label_fields(FIRST)},
        {"id": "copied", **make_label_fields(FIRST)},
        {"id": "copied", **make_label_fields(FIRST, SECOND), **later_fields},
        {"id": None, **make_label_fields(FIRST)},
        {"id": None, **make_label_fields(SECOND, FIRST)},
        {"id": "no label", "violation_type": None},
        {"id": "", "created_datetime": None, **make_label_fields(FIRST)},
    )
    raw_df = raw_df.union(raw_df.where(F.col("id") == ""))
    store = RestatedEvents(spark, str(tmp_path))
    store.load(raw_df)
    cleaned_df = clean_events(
        merges.as_initial_delivery(raw_df), order=merges.DELIVERY_ORDER
    )
    assert collect_sorted_rows(
        store.monthly.read(), *cleaned_df.columns
    ) == collect_sorted_rows(cleaned_df)
    expected_versions = [("", 8), ("copied", 4), ("label twice", 1), ("no label", 7)]
    assert (
        collect_sorted_rows(store.versions.read(), "id", "row_order")
        == expected_versions
    )

    relabelled = {
        "id": "label twice",
        **make_label_fields(SECOND, SECOND),
        **later_fields,
    }
    store.correct(
        updates(spark, 1, relabelled, relabelled, {"id": None, **later_fields})
    )
    changed_df = store.changes().where("change != 'kept'")
    assert collect_sorted_rows(changed_df, "change", "violation") == [
        ("replaced", SECOND),
        ("withdrawn", FIRST),
    ]


def test_empty_initial_load_can_be_corrected(spark, tmp_path):
    store = RestatedEvents(spark, str(tmp_path))
    store.load(records(spark))
    store.correct(updates(spark, 1, {"id": "new"}))
    assert collect_sorted_rows(store.changes(), "id", "change") == [("new", "added")]
