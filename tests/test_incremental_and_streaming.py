"""Test incremental loads and streaming jobs: late duplicates, idempotency and failure recovery."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from kerbscope import cli
from kerbscope.cleaning.events import clean_events
from kerbscope.features.cells import get_cell_columns, compute_cell_features
from kerbscope.incremental import merges, refresh
from kerbscope.incremental.store import RecordStore
from kerbscope.operators import joins
from kerbscope.session import BROADCAST_ROWS_KEY, session_conf
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.run_folder import RunFolder
from kerbscope.sources.schema import RECORD_SCHEMA, UPDATE_SCHEMA
from kerbscope.streaming import event_jobs
from kerbscope.streaming.arrivals import Inbox, StateSizing, replay
from kerbscope.streaming.validation_job import ValidationMatchJob
from tests.helpers import (
    assert_rows_equal,
    records,
    collect_sorted_rows,
    table,
    updates,
)

BOTH_LABELS = '["NO PARKING", "DOUBLE PARKING"]'


def modified_on(day):
    return {"modified_datetime": f"2025-03-{day:02d} 00:00:00"}


def test_merging_a_delivery_is_idempotent(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path / "store"))
    store.load(
        records(
            spark, modified_on(5), modified_on(5), {}, {"id": None}, {"latitude": 12.8}
        )
    )
    delivery = updates(
        spark,
        1,
        {
            "id": "T1",
            "violation_type": BOTH_LABELS,
            "vehicle_number": None,
            **modified_on(6),
        },
        {"id": "T2", "latitude": 13.1, **modified_on(5)},
        {"id": "T3", **modified_on(1)},
        {"id": None},
        {"id": "late", "latitude": 13.1},
    )
    store.update(delivery)
    changed_cells = collect_sorted_rows(
        store.cells.added(0, 1), "added_events", "is_new_cell"
    )
    delivery.write.parquet(str(tmp_path / "again"))
    cli.main(
        [
            "merge",
            str(tmp_path / "store"),
            "--updates",
            str(tmp_path / "again"),
            "--compact",
        ],
        spark,
    )

    events = store.events.read()
    assert collect_sorted_rows(events.where("delivery_no = 1"), "id", "violation") == [
        ("T1", "DOUBLE PARKING"),
        ("late", "NO PARKING"),
    ]
    assert collect_sorted_rows(
        store.versions.read(), "id", "delivery_no", "vehicle_number"
    ) == [
        ("T1", 1, None),
        ("T2", None, "V1"),
        ("T3", 1, "V1"),
        ("T5", None, "V1"),
        ("late", 1, "V1"),
    ]
    assert changed_cells == [(1, False), (1, True)]
    assert_rows_equal(
        collect_sorted_rows(store.cells.read(), *get_cell_columns()),
        collect_sorted_rows(compute_cell_features(events)),
    )


def test_anti_join_prefilters_history_when_delivery_exceeds_broadcast_limit(
    spark, monkeypatch
):
    history = spark.range(200_000).selectExpr("nullif(id, 0) AS id")
    ids = [None, *random.Random(0).sample(range(1, 400_000), 2000)]
    delivery = table(spark, "id int", [(n,) for n in ids])
    join_input_counts = []
    original_join = joins.lookup_join

    def spy_join(fact_df, *args):
        join_input_counts.append(fact_df.count())
        return original_join(fact_df, *args)

    monkeypatch.setattr(joins, "lookup_join", spy_join)
    with session_conf(
        spark, {BROADCAST_ROWS_KEY: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        new_rows = collect_sorted_rows(
            joins.anti_join_history(delivery, history, ["id"])
        )
    assert new_rows == sorted((n,) for n in ids[1:] if n >= 200_000)
    assert 0 < sum(join_input_counts) < len(ids)


def test_refresh_skips_old_events_and_unaffected_tiles(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    store.load(records(spark, {}, {"vehicle_number": "V2"}, {"latitude": 12.75}))
    merges.append_new_events(
        store.events, merges.as_delivery(updates(spark, 1, {"id": "new"}))
    )
    unaffected_tile = min(tmp_path.glob("cells/_tallies/layer=0/*/tile=*"))
    # Corrupt these files so that any attempt to read them fails.
    for path in [
        *tmp_path.glob("events/layer=0/*/*.parquet"),
        *unaffected_tile.glob("*.parquet"),
    ]:
        path.write_bytes(b"spoilt")
    refresh.refresh_cells(store.cells, store.events)
    actual = collect_sorted_rows(
        store.cells.read(), "violation_count", "unique_vehicles", "added_events"
    )
    assert actual == [(1, 1, 0), (3, 2, 1)]


def test_backlog_yields_one_batch_per_delivery_in_order(spark):
    delivery_numbers = random.Random(0).sample(range(-5, 60), 20)
    backlog = updates(
        spark, 1, *({"delivery_no": number} for number in delivery_numbers)
    )
    batches = [
        collect_sorted_rows(batch, "delivery_no")
        for batch in merges.iter_deliveries(backlog)
    ]
    assert batches == [[(number,)] for number in sorted(delivery_numbers)]


def feed_batches(job, *batches, schema=RECORD_SCHEMA):
    inbox = Inbox(job.spark, f"{job.folder}/inbox", schema)
    replay({inbox: batches}, lambda: job.start(inbox.stream()))
    return inbox


def test_deduplication_keeps_first_record_within_and_across_batches(spark, tmp_path):
    first_batch = records(
        spark, {"id": "A", "latitude": 0.0}, *[{"id": None}] * 20
    ).orderBy("source_order", ascending=False)
    second_batch = records(
        spark,
        {"id": "A", "created_datetime": None},
        {"id": None, "violation_type": BOTH_LABELS},
        start=30,
    )
    job = event_jobs.CleanEventsJob(spark, str(tmp_path))
    feed_batches(job, first_batch, second_batch)
    expected = clean_events(first_batch.union(second_batch))
    assert collect_sorted_rows(job.result(), *expected.columns) == collect_sorted_rows(
        expected
    )


def test_stream_keeps_state_partitions_and_drops_out_of_order_duplicates(
    spark, tmp_path
):
    job = event_jobs.CleanEventsJob(spark, str(tmp_path))
    inbox = Inbox(spark, str(tmp_path / "inbox"), RECORD_SCHEMA)
    inbox.deliver(records(spark, {}, {}, start=10), "first")
    command = ["stream", "clean-events", job.folder, "--records", inbox.path]
    cli.main([*command, "--state-partitions", "2"], spark)
    inbox.deliver(records(spark, {"id": "T11"}, {}, {}, start=8), "earlier and resent")
    cli.main(command, spark)
    assert collect_sorted_rows(job.result(), "source_order", "id") == [
        (9, "T9"),
        (10, "T10"),
        (11, "T11"),
    ]
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    with pytest.raises(SystemExit, match="new folder"):
        cli.main([*command, "--state-partitions", "5"], spark)


def test_state_sizing_defaults_to_session_shuffle_partitions(spark, tmp_path):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert StateSizing().kept_in(spark, str(tmp_path)) == StateSizing(400, 20)
    assert StateSizing().kept_in(spark, str(tmp_path)) == StateSizing(400, 20)


def test_partially_written_batch_is_retried_without_double_counting(
    spark, tmp_path, monkeypatch
):
    job = event_jobs.CellHoursJob(spark, str(tmp_path))
    inbox = feed_batches(
        job, records(spark, {}, {"created_datetime": "2025-07-01 00:00:00"})
    )
    late_record = {"created_datetime": "2025-03-03 10:59:59"}
    inbox.deliver(
        records(
            spark,
            late_record,
            {**late_record, "vehicle_number": "V2"},
            {"id": "T1"},
            start=3,
        ),
        "late",
    )
    original_write = LayeredTable.write

    def fail_on_counts_write(target_table, *args):
        if target_table.key:
            raise OSError("the disk is full")
        original_write(target_table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk is full"
    ):
        patch.setattr(LayeredTable, "write", fail_on_counts_write)
        job.start(inbox.stream()).awaitTermination()
    inbox.deliver(records(spark, {"id": "T3"}, start=9), "resent")
    for _ in range(2):
        cli.main(
            ["stream", "cell-hours", job.folder, "--records", inbox.path, "--compact"],
            spark,
        )

    actual = collect_sorted_rows(
        job.result(), "hour_start", "violation_events", "unique_vehicles"
    )
    assert actual == [(datetime(2025, 3, 3, 10), 3, 2), (datetime(2025, 7, 1), 1, 1)]


def test_alert_is_emitted_once_in_batch_containing_fifth_record(spark, tmp_path):
    job = event_jobs.ChronicAlertsJob(spark, str(tmp_path))
    relabelled = {"id": "T1", "violation_type": BOTH_LABELS}
    feed_batches(
        job,
        records(spark, {}, {}, {"violation_type": BOTH_LABELS}, {"id": None}),
        records(spark, relabelled, {}, {"created_datetime": None}, {}, start=5),
        records(spark, *[{}] * 6, start=9),
    )
    second_batch = job.tables["alerts"].added(0, 1)
    assert (
        collect_sorted_rows(job.result())
        == collect_sorted_rows(second_batch)
        == [("V1", "T7", 7, None, 1)]
    )


def test_hotspot_activity_counts_only_new_events(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path / "run"))
    run.save(
        events=clean_events(records(spark, {})),
        clustered_cells=table(
            spark, "grid_row long, grid_col long, cluster_id long", [(8667, 51667, 0)]
        ),
        ranked_hotspots=table(spark, "cluster_id long, rank long", [(0, 1)]),
    )
    job = event_jobs.HotspotActivityJob(run, str(tmp_path / "job"))
    unmatched_record = {"latitude": 12.8, "created_datetime": None}
    feed_batches(
        job,
        updates(spark, 1, {"id": "T1"}, {"id": "A"}, {"id": "B", **unmatched_record}),
        updates(spark, 2, {"id": "A"}, {"id": "C"}, {"id": "D", **unmatched_record}),
        schema=UPDATE_SCHEMA,
    )
    assert collect_sorted_rows(job.result()) == [
        (-1, None, None, 2, 2),
        (0, date(2025, 3, 3), 1, 2, 0),
    ]


def test_validations_match_tickets_regardless_of_arrival_order(spark, tmp_path):
    def make_validation(ticket_id, day_and_time):
        return {"id": ticket_id, "validation_timestamp": f"2025-03-{day_and_time}"}

    job = ValidationMatchJob(spark, str(tmp_path))
    ticket_inbox = Inbox(spark, str(tmp_path / "tickets"), RECORD_SCHEMA)
    update_inbox = Inbox(spark, str(tmp_path / "changes"), UPDATE_SCHEMA)
    batches_by_inbox = {
        ticket_inbox: [
            records(spark, {}, {}, make_validation("done", "04 00:00:00")),
            records(spark, {}, {"id": "T4"}, start=4),
        ],
        update_inbox: [
            updates(
                spark,
                1,
                make_validation("T4", "03 10:00:00"),
                make_validation("T2", "03 09:59:59"),
            ),
            updates(
                spark,
                2,
                make_validation("T1", "17 10:00:00"),
                make_validation("T2", "17 10:00:01"),
            ),
        ],
    }
    replay(
        batches_by_inbox,
        lambda: job.start(ticket_inbox.stream(), update_inbox.stream()),
    )
    actual = collect_sorted_rows(
        job.result(), "source_order", "update_order", "lag_hours"
    )
    assert actual == [(1, 200, 336.0), (2, None, None), (4, 100, 0.0), (5, 100, 0.0)]


def test_salted_join_replicates_update_once_per_configured_salt(spark, tmp_path):
    ticket_inbox = Inbox(spark, str(tmp_path / "tickets"), RECORD_SCHEMA)
    update_inbox = Inbox(spark, str(tmp_path / "changes"), UPDATE_SCHEMA)
    ticket_inbox.deliver(records(spark, {}), "one")
    validation = {"id": "T1", "validation_timestamp": "2025-03-04 10:00:00"}
    update_inbox.deliver(updates(spark, 1, validation), "one")
    job = ValidationMatchJob(spark, str(tmp_path))
    query = job.start(
        ticket_inbox.stream(), update_inbox.stream(), sizing=StateSizing(2, salts=9)
    )
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numShufflePartitions, state.numRowsUpdated) == (2, 1 + 9)
    assert collect_sorted_rows(job.result(), "lag_hours") == [(24.0,)]
