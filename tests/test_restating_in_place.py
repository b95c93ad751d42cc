"""Loading and correcting the monthly events avoids shuffling most of the ticket data."""

from __future__ import annotations

import random
import uuid

import pytest

from kerbscope.incremental.restating import RestatedEvents
from kerbscope.operators.frames import first_per_key
from kerbscope.operators.joins import anti_join_batch, deduplicate_wide_rows
from kerbscope.session import BROADCAST_ROWS_KEY, session_conf
from tests.helpers import records, collect_sorted_rows, table, updates

TICKETS, NOTE_BYTES = 200, 10_000


@pytest.fixture
def wordy(spark, tmp_path):
    # Use random synthetic descriptions so that shuffle compression cannot hide their size.
    descriptions = (
        random.Random(seed).randbytes(NOTE_BYTES // 2).hex() for seed in range(TICKETS)
    )
    records(spark, *({"description": text} for text in descriptions)).write.parquet(
        str(tmp_path / "in")
    )
    return spark.read.parquet(str(tmp_path / "in"))


def measure_shuffle_bytes(spark, action):
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_stage_ids
    )


def test_deduplicate_wide_rows_keeps_first_row_per_key(spark):
    rng = random.Random(0)
    key_values = [None] * 20 + ["crowded"] * 40 + list(map(str, range(200)))
    rows = [
        (n, rng.choice(key_values), rng.choice([None, "crowded"])) for n in range(300)
    ]
    df = table(spark, "n int, a string, b string", rows + rows[:9])
    keys = ["a", "b"]
    expected = collect_sorted_rows(first_per_key(df, keys, ["n"]))
    assert collect_sorted_rows(deduplicate_wide_rows(df, keys, ["n"])) == expected
    assert deduplicate_wide_rows(df.limit(0), keys, ["n"]).isEmpty()


def test_initial_load_avoids_shuffling_wide_columns(spark, wordy, tmp_path):
    store = RestatedEvents(spark, str(tmp_path / "store"))
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: store.load(wordy))
        < TICKETS * NOTE_BYTES / 5
    )
    assert collect_sorted_rows(
        store.monthly.read(), "id", "description"
    ) == collect_sorted_rows(wordy, "id", "description")


def test_anti_join_keeps_rows_whose_key_is_not_in_batch(spark, either_plan):
    history_df = table(
        spark, "n int, key string", list(enumerate(["a", None, "b", "b", "c"]))
    )
    batch_df = table(spark, "key string", [("a",), (None,), ("d",), ("a",)])
    assert collect_sorted_rows(anti_join_batch(history_df, batch_df, ["key"])) == [
        (2, "b"),
        (3, "b"),
        (4, "c"),
    ]


def test_correction_too_large_to_broadcast_avoids_shuffling_unaffected_events(
    spark, wordy, tmp_path
):
    store = RestatedEvents(spark, str(tmp_path / "store"))
    store.load(wordy)
    june_fields = {
        "modified_datetime": "2025-08-01 00:00:00",
        "created_datetime": "2025-06-06 10:00:00",
    }
    delivery_df = updates(
        spark, 1, *({"id": f"T{n}", **june_fields} for n in range(1, 6))
    )
    with session_conf(
        spark, {BROADCAST_ROWS_KEY: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert (
            0
            < measure_shuffle_bytes(spark, lambda: store.correct(delivery_df))
            < TICKETS * NOTE_BYTES / 5
        )
    assert collect_sorted_rows(store.latest(42), "id") == [
        (f"T{n}",) for n in range(1, 6)
    ]
    assert store.monthly.read().count() == TICKETS
