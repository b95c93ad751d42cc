"""Stage 1 deduplicates a large table without shuffling full records."""

from __future__ import annotations

import random

import pytest

from kerbscope.cleaning.events import clean_events
from kerbscope.operators.frames import first_per_key
from kerbscope.plans import stages
from kerbscope.session import BROADCAST_ROWS_KEY, TASK_ROWS_KEY, session_conf
from kerbscope.settings import DEFAULTS
from kerbscope.sources.run_folder import RunFolder
from tests.helpers import records, collect_sorted_rows, updates
from tests.test_restating_in_place import NOTE_BYTES, TICKETS, measure_shuffle_bytes


@pytest.fixture(params=["1000", "1"], ids=["few repeats", "many repeats"])
def large_table(request, spark):
    with session_conf(spark, {TASK_ROWS_KEY: "9", BROADCAST_ROWS_KEY: request.param}):
        yield


@pytest.fixture
def run(spark, tmp_path):
    return RunFolder(spark, str(tmp_path / "run"))


def save_rows(df, path):
    df.write.parquet(str(path))
    return str(path)


def test_deduplication_does_not_shuffle_full_records(spark, run, tmp_path, large_table):
    # Use random synthetic descriptions so that shuffle compression cannot hide their size.
    descriptions = (
        random.Random(seed).randbytes(NOTE_BYTES // 2).hex() for seed in range(TICKETS)
    )
    raw_df = records(
        spark,
        *({"description": text} for text in descriptions),
        {"id": "T1"},
        {"id": "T2"},
    )
    path = save_rows(raw_df, tmp_path / "raw")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: stages.clean_table(run, DEFAULTS, path)
    )
    assert 0 < shuffle_bytes < TICKETS * NOTE_BYTES / 5
    expected_df = first_per_key(raw_df, ["id"], ["source_order"])
    assert collect_sorted_rows(
        run.load("events"), "id", "description"
    ) == collect_sorted_rows(expected_df, "id", "description")


@pytest.mark.parametrize("sent_again", [0, 40])
def test_clean_table_matches_clean_events_on_dirty_input(
    spark, run, tmp_path, large_table, sent_again
):
    rng = random.Random(0)
    violation_types = [
        None,
        "NO PARKING",
        '["NO PARKING", "NO PARKING"]',
        '["WRONG PARKING", "SPEEDING"]',
    ]
    overrides = (
        {
            "id": rng.choice([None, "crowded", f"T{rng.randrange(99)}", f"U{i}"]),
            "violation_type": rng.choice(violation_types),
            "latitude": rng.choice([13.0, 13.1, 13.2, 14.0, None, float("nan")]),
        }
        for i in range(300)
    )
    raw_df = records(spark, *overrides)
    raw_df = raw_df.union(raw_df.where(f"source_order <= {sent_again}"))
    stages.clean_table(run, DEFAULTS, save_rows(raw_df, tmp_path / "raw"))
    assert run.load("events").dtypes == clean_events(raw_df).dtypes
    assert collect_sorted_rows(run.load("events")) == collect_sorted_rows(
        clean_events(raw_df)
    )


def test_deliveries_are_ordered_after_initial_load(spark, run, tmp_path, large_table):
    raw_path = save_rows(records(spark, *[{}] * 10, start=500), tmp_path / "raw")
    updates_df = updates(spark, 2, {"id": "new"}).union(
        updates(spark, 1, {"id": "T500"}, {"id": "new"})
    )
    stages.clean_table(
        run, DEFAULTS, raw_path, save_rows(updates_df, tmp_path / "later")
    )
    expected = [(f"T{i}", None) for i in range(500, 510)] + [("new", 1)]
    assert collect_sorted_rows(run.load("events"), "id", "delivery_no") == expected


def test_large_table_with_duplicates_is_scanned_twice(
    spark, run, tmp_path, monkeypatch
):
    raw_df = records(spark, *[{}] * 9, {"id": "T1"})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = raw_df.mapInArrow(count_rows, raw_df.schema)
    monkeypatch.setattr(stages, "with_source_columns", lambda _: instrumented_df)
    with session_conf(spark, {TASK_ROWS_KEY: "9"}):
        stages.clean_table(run, DEFAULTS, save_rows(raw_df, tmp_path / "raw"))
    assert (rows_read.value, run.load("events").count()) == (20, 9)
