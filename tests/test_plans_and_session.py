"""Test the physical plan properties needed at scale, and checkpoint directory handling."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from kerbscope.cleaning.events import clean_events
from kerbscope.features.cells import compute_cell_features
from kerbscope.features.time_counts import hour_histogram
from kerbscope.offenders import vehicles
from kerbscope.offenders.vehicles import repeat_offenders, top_offenders
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.radius_join import radius_join
from kerbscope.plans import stages
from kerbscope.session import (
    BROADCAST_ROWS_KEY,
    new_work_folder,
    session_conf,
    shared_folder,
)
from kerbscope.settings import DEFAULTS
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.run_folder import RunFolder
from tests.helpers import records, collect_sorted_rows

NO_BROADCAST_CONF = {
    BROADCAST_ROWS_KEY: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def events(spark, data_dir):
    return clean_events(Dataset(spark, data_dir).records)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_pushes_down_bounding_box_filter_and_prunes_columns(events, plan_of):
    plan = plan_of(hour_histogram(events), "formatted")
    assert "GreaterThanOrEqual(latitude,12.7)" in plan
    scanned_columns = set(
        re.findall(r"(\w+):\w", re.search("ReadSchema: (.*)", plan)[1])
    )
    assert scanned_columns == {
        "source_order",
        "id",
        "latitude",
        "longitude",
        "violation_type",
        "created_datetime",
    }


def test_cleaning_shuffles_once_with_map_side_deduplication(events, plan_of):
    _, before_shuffle = plan_of(events).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_cell_features_use_one_scan_without_joins_or_python_udfs(events, plan_of):
    plan = plan_of(compute_cell_features(events))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "Python" not in plan


def test_top_offenders_avoids_global_sort(events, plan_of):
    plan = plan_of(top_offenders(repeat_offenders(events)))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_skewed_plate_types_are_truncated_before_merging_partial_aggregates(
    spark, monkeypatch
):
    skewed_df = spark.range(200_000).selectExpr(
        "id AS source_order",
        "string(id) AS id",
        "'UNREADABLE' AS vehicle_number",
        "nullif(concat('type ', id DIV 2), 'type 0') AS vehicle_type",
        "timestamp_seconds(id) AS created_datetime",
    )
    original_merge = vehicles.merged_tallies
    shuffled_types = []

    def spy_merge(partials_df, *args):
        shuffled_types.extend(
            types for (types,) in collect_sorted_rows(partials_df, "listed_types")
        )
        return original_merge(partials_df, *args)

    monkeypatch.setattr(vehicles, "merged_tallies", spy_merge)
    actual = collect_sorted_rows(
        repeat_offenders(skewed_df), "violation_records", "vehicle_types"
    )
    assert actual == [(200_000, "type 1, type 10, type 100")]
    assert len(shuffled_types) == 64 and set(map(len, shuffled_types)) == {3}


def test_cleaning_scans_raw_records_twice(spark, tmp_path, monkeypatch):
    raw_df = records(spark, *[{}] * 10)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = raw_df.mapInArrow(count_rows, raw_df.schema)
    monkeypatch.setattr(stages, "with_source_columns", lambda _: instrumented_df)
    raw_df.write.parquet(str(tmp_path / "raw"))
    stages.clean_table(
        RunFolder(spark, str(tmp_path / "run")), DEFAULTS, str(tmp_path / "raw")
    )
    assert rows_read.value == 20


def test_large_radius_join_uses_sort_merge_join(spark, events, plan_of):
    with session_conf(spark, NO_BROADCAST_CONF):
        plan = plan_of(
            radius_join(events.select("latitude", "longitude"), 0.12, rows=11)
        )
    assert (
        "SortMergeJoin" in plan and "Broadcast" not in plan and "Cartesian" not in plan
    )


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_join_broadcasts_only_within_row_limit(
    spark, plan_of, rows, is_broadcast
):
    with session_conf(spark, NO_BROADCAST_CONF):
        plan = plan_of(lookup_join(spark.range(100), spark.range(rows), ["id"]))
    assert ("Broadcast" in plan) == is_broadcast


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_work_folder(spark, "run") for _ in range(2))
    assert first != second and first.startswith(shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,3000]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
