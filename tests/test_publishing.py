"""Test that readers still see the last published table or run after a failed write or rerun."""

from __future__ import annotations

import pytest

from kerbscope import cli
from kerbscope.plans.publishing import PublishedRuns
from kerbscope.sources import formats
from kerbscope.sources.versions import VersionStore
from tests.helpers import DuckDbOracle, collect_sorted_rows
from tests.test_runs import generate_export_csv, get_file_mtimes


def test_failed_write_preserves_last_version_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    formats.save(spark.range(2), path)
    snapshot_df = formats.load(spark, path)
    with pytest.raises(Exception, match="cut short"):
        formats.save(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('cut short')) id"),
            path,
        )
    assert collect_sorted_rows(formats.load(spark, path)) == [(0,), (1,)]
    formats.save(snapshot_df.selectExpr("id + 10 AS id"), path)
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(
        spark.read.parquet(formats.resolve_data_folder(spark, path))
    ) == [(10,), (11,)]


def test_truncated_version_pointer_is_ignored(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    for number in range(10):
        versions.publish(versions.draft(), made=number)
    (tmp_path / "_published" / "v11").write_text('{"made": 1')
    assert (versions.first().note, versions.current().note) == (
        {"made": 0},
        {"made": 9},
    )
    assert versions.draft().number == 12


def test_dashboard_reads_last_published_run_after_failed_rerun(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(generate_export_csv())
    location = str(tmp_path / "published")
    with pytest.raises(formats.MissingOutputError, match="No run"):
        PublishedRuns(spark, location).current()
    command = ["publish", location, "--csv", str(tmp_path / "export.csv")]
    cli.main(command, spark)
    original_mtimes = get_file_mtimes(tmp_path / "published" / "v1")
    with pytest.raises(SystemExit, match="no hotspots"):
        cli.main([*command, "--min-samples", "9"], spark)
    assert formats.is_saved(spark, f"{location}/v2/cells")
    assert PublishedRuns(spark, location).current()[0] == 1
    assert get_file_mtimes(tmp_path / "published" / "v1") == original_mtimes
    cli.main(["dashboard", location], spark)
    assert "Route 3" in capsys.readouterr().out


@pytest.mark.parametrize("query", ["publish_run_versions"])
def test_first_run_stays_published_until_third_run_succeeds(
    ask, answers, data_dir, query
):
    statements = {
        "events": ("clean_events", "NULL"),
        "cells": ("build_features", "violation_count"),
        "offenders": ("repeat_offenders", "NULL"),
        "hour_counts": ("hour_histogram", "violation_events"),
        "weekday_counts": ("weekday_histogram", "violation_events"),
        "clustered_cells": ("cluster_cells", "violation_count"),
        "hotspots": ("detect_hotspots", "point_count"),
        "ranked_hotspots": ("score_hotspots", "point_count"),
        "routes": ("plan_patrols", "NULL"),
        "stops": ("patrol_stops", "NULL"),
    }
    oracle_by_run = {1: answers, 3: DuckDbOracle(data_dir, updates_as_records=True)}
    expected = [
        (after_run, table_name, published_run, *totals)
        for after_run, published_run in enumerate([1, 1, 3], start=1)
        for table_name, (statement, count_expr) in statements.items()
        for totals in oracle_by_run[published_run].rows(
            f"SELECT count(*), sum({count_expr}) FROM {statement}", [statement]
        )
    ]
    assert collect_sorted_rows(ask(query)) == sorted(expected)
