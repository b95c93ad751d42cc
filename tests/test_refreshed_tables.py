"""Incremental offender and monthly event refreshes: updates, pruning and failure recovery."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime

import pytest

from kerbscope import cli
from kerbscope.incremental import merges
from kerbscope.incremental.offenders import open_offender_table, refresh_offenders
from kerbscope.incremental.restating import RestatedEvents
from kerbscope.settings import DEFAULTS
from kerbscope.sources import formats
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.versions import VersionStore
from tests.helpers import assert_rows_equal, records, collect_sorted_rows, updates

BOTH_LABELS = '["NO PARKING", "DOUBLE PARKING"]'
MARCH, APRIL, MAY, JUNE = (date(2025, month, 1) for month in range(3, 7))


def on(day):
    return {"created_datetime": day and f"2025-{day} 10:00:00"}


def make_ticket_update(ticket_id, **overrides):
    return {"id": ticket_id, "modified_datetime": "2025-08-01 00:00:00", **overrides}


def test_offender_refresh_skips_old_events_and_writes_only_changed_vehicles(
    spark, tmp_path
):
    events = LayeredTable(spark, str(tmp_path / "events"))
    offenders = open_offender_table(spark, str(tmp_path / "vehicles"))
    type_rows = (
        {"vehicle_type": vehicle_type}
        for vehicle_type in ("VAN, SMALL", "CAR", "TRUCK")
    )
    other_rows = [{"vehicle_number": "calm"}, *[{"vehicle_number": "chronic"}] * 5]
    merges.append_new_events(
        events, merges.as_initial_delivery(records(spark, *type_rows, *other_rows))
    )
    refresh_offenders(offenders, events)
    # Corrupt the initial layer so that any read of it fails.
    for path in tmp_path.glob("events/layer=0/*/*.parquet"):
        path.write_bytes(b"spoilt")

    relabelled = {"id": "T4", "vehicle_number": "calm", "violation_type": BOTH_LABELS}
    relabelled |= on("01-01")
    first_df = updates(
        spark, 1, {"id": "A", "vehicle_type": "BUS", **on("02-01")}, relabelled
    )
    second_df = updates(spark, 2, {"id": "B"}, {"id": None, "vehicle_number": "new"})
    third_df = updates(spark, 3, {"id": "C"}, {"id": "D", "vehicle_number": "chronic"})
    for delivery_df in (first_df, second_df.union(third_df), second_df):
        merges.append_new_events(events, merges.as_delivery(delivery_df))
        refresh_offenders(offenders, events)
    refresh_offenders(offenders, events)

    assert collect_sorted_rows(offenders.added(0, 1), "vehicle_number") == [("V1",)]
    state_columns = ("state.previous_records", "state.chronic_since_delivery")
    assert collect_sorted_rows(
        offenders.read(), "vehicle_number", "violation_records", *state_columns
    ) == [
        ("V1", 6, 3, 2),
        ("calm", 1, 1, None),
        ("chronic", 6, 5, None),
        ("new", 0, None, None),
    ]
    v1_df = offenders.read().where("vehicle_number = 'V1'")
    expected = [(datetime(2025, 2, 1, 10), "BUS, CAR, TRUCK", True)]
    assert (
        collect_sorted_rows(v1_df, "first_seen", "vehicle_types", "is_chronic_5_plus")
        == expected
    )


@pytest.fixture
def store(spark, tmp_path):
    tickets = [
        on("03-03"),
        {**on("04-04"), "violation_type": BOTH_LABELS},
        on("05-05"),
        on(None),
    ]
    event_store = RestatedEvents(spark, str(tmp_path))
    event_store.load(records(spark, *tickets, {"id": None, **on("04-30")}))
    return event_store


def test_corrections_move_replace_and_withdraw_events_exactly_once(
    spark, store, tmp_path, monkeypatch
):
    delivery_df = updates(
        spark,
        1,
        make_ticket_update("T1", **on("06-06")),
        make_ticket_update("T2", **on("04-04")),
        {"id": "T3", "latitude": 0.0},
        make_ticket_update("T4", latitude=0.0),
        make_ticket_update(None, violation_type=BOTH_LABELS),
        {"id": "late", **on("06-07")},
    )
    initial_rows = collect_sorted_rows(store.monthly.read())
    original_publish = VersionStore.publish

    def fail_on_monthly_publish(version_store, draft, **metadata):
        if "months" in metadata:
            raise OSError("the disk is full")
        original_publish(version_store, draft, **metadata)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionStore, "publish", fail_on_monthly_publish)
        store.correct(delivery_df)
    assert collect_sorted_rows(store.monthly.read()) == initial_rows

    delivery_df.write.parquet(str(tmp_path / "delivery"))
    cli.main(["restate", str(tmp_path), "--updates", str(tmp_path / "delivery")], spark)
    corrected_version = store.monthly.current()
    store.correct(delivery_df)
    assert store.monthly.current() == corrected_version
    assert corrected_version.note["months"] == {
        "2025-04-01": 3,
        "2025-05-01": 1,
        "2025-06-01": 3,
    }
    assert collect_sorted_rows(
        store.changes(), "id", "violation", "change", "month"
    ) == [
        (None, "NO PARKING", "kept", APRIL),
        ("T1", "NO PARKING", "replaced", JUNE),
        ("T2", "DOUBLE PARKING", "withdrawn", APRIL),
        ("T2", "NO PARKING", "replaced", APRIL),
        ("T3", "NO PARKING", "kept", MAY),
        ("T4", "NO PARKING", "withdrawn", None),
        ("late", "NO PARKING", "added", JUNE),
    ]
    assert store.monthly.read().count() == 5


def test_date_range_read_prunes_other_month_partitions(store, tmp_path):
    # Corrupt the out-of-range partitions so that any read of them fails.
    for month in (MARCH, MAY):
        next(tmp_path.glob(f"monthly_events/v1/month={month}/*.parquet")).write_bytes(
            b"spoilt"
        )
    period_df = store.between(date(2025, 4, 2), date(2025, 4, 29))
    plan = period_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ >= 2025-04-01", plan)
    assert collect_sorted_rows(period_df, "id") == [("T2",), ("T2",)]


def test_latest_days_reflect_corrections_and_prune_partitions(spark, tmp_path):
    store = RestatedEvents(spark, str(tmp_path))
    store.load(
        records(spark, *map(on, ["03-09", "04-29", "04-30", "05-02", "06-20", None]))
    )
    # Corrupt the March partition so that any read of it fails.
    next(tmp_path.glob(f"monthly_events/v1/month={MARCH}/*.parquet")).write_bytes(
        b"spoilt"
    )
    assert collect_sorted_rows(store.latest(3), "id") == [("T5",)]
    store.correct(updates(spark, 1, make_ticket_update("T5", latitude=0.0)))
    assert collect_sorted_rows(store.latest(3), "id") == [("T3",), ("T4",)]
    with pytest.raises(ValueError, match="at least one day"):
        store.latest(0)


def test_latest_days_are_empty_when_all_timestamps_are_null(spark, tmp_path):
    store = RestatedEvents(spark, str(tmp_path))
    store.load(records(spark, on(None)))
    assert store.monthly.read().count() == 1 and store.latest(7).isEmpty()


def test_correction_reads_only_affected_partitions(spark, store, tmp_path):
    def corrupt_partition(month):
        # Corrupt every version of the partition so that any read of it fails.
        for path in tmp_path.glob(f"monthly_events/v*/month={month}/*.parquet"):
            path.write_bytes(b"spoilt")

    corrupt_partition(MAY)
    store.correct(
        updates(
            spark,
            1,
            make_ticket_update("T1", **on("06-06")),
            make_ticket_update("T2", latitude=0.0),
        )
    )
    assert collect_sorted_rows(store.between(APRIL, date(2025, 4, 30)), "id") == [
        (None,)
    ]

    # T2 was withdrawn from April, so reinserting it must not read that partition.
    corrupt_partition(APRIL)
    later_fields = {"modified_datetime": "2025-08-02 00:00:00", **on("03-09")}
    store.correct(
        updates(
            spark,
            2,
            make_ticket_update("T1", **later_fields),
            make_ticket_update("T2", **later_fields),
        )
    )
    assert collect_sorted_rows(store.between(MARCH, date(2025, 3, 31)), "id") == [
        ("T1",),
        ("T2",),
    ]
    assert str(JUNE) not in store.monthly.current().note["months"]


def test_rejects_time_zone_mismatch_and_reversed_date_range(spark, store, tmp_path):
    kolkata_store = RestatedEvents(
        spark, str(tmp_path), replace(DEFAULTS, time_zone="Asia/Kolkata")
    )
    with pytest.raises(ValueError, match="months are those of UTC"):
        kolkata_store.between(APRIL, MAY)
    with pytest.raises(ValueError, match="months are those of UTC"):
        kolkata_store.correct(updates(spark, 1, make_ticket_update("T1")))
    with pytest.raises(SystemExit, match="before it begins"):
        cli.main(["period", str(tmp_path), str(MAY), str(APRIL)], spark)


def test_full_month_period_ranking_matches_monthly_ranking(
    spark, data_dir, answers, tmp_path
):
    store_path = str(tmp_path / "months")
    output_path = str(tmp_path / "april")
    RestatedEvents(spark, store_path).load(Dataset(spark, data_dir).records)
    cli.main(
        ["period", store_path, "2025-04-01", "2025-04-30", "--out", output_path], spark
    )
    columns = ("rank", "cluster_id", "impact_score")
    table_name = "monthly_hotspot_ranking"
    april_sql = f"SELECT {', '.join(columns)} FROM {table_name} WHERE month = '{APRIL}'"
    expected = answers.rows(april_sql, [table_name])
    assert expected
    assert_rows_equal(
        collect_sorted_rows(formats.load(spark, output_path), *columns), expected
    )
