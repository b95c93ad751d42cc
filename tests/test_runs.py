"""End-to-end CLI runs: idempotency, failure handling, resuming and reading saved outputs."""

from __future__ import annotations

import json
import shutil
from collections import Counter
from pathlib import Path

import pytest

from kerbscope import cli
from kerbscope.dashboard.saved_run import Dashboard, build_what_if_panels
from kerbscope.plans import recurring, runs
from kerbscope.sources import formats
from kerbscope.sources.formats import MissingOutputError
from kerbscope.sources.run_folder import RunFolder
from kerbscope.sources.schema import SOURCE_COLUMNS
from tests.helpers import DuckDbOracle, assert_rows_equal, collect_sorted_rows, updates


def generate_export_csv():
    """Generate a synthetic CSV export with six hotspots, each at the corner of four grid cells."""
    lines = [
        "id,latitude,longitude,violation_type,created_datetime,vehicle_number,shift"
    ]
    for hotspot in range(6):
        lat = (8600.5 + 10 * hotspot) * 0.0015
        lon = (51600.5 + 3 * hotspot**2) * 0.0015
        for ticket in range(4 + 3 * hotspot):
            lat_offset, lon_offset = (
                0.0001 * (-1) ** (ticket // step) for step in (1, 2)
            )
            timestamp = f"2025-03-{1 + ticket:02d} {ticket:02d}:00:00"
            lines.append(
                f"{hotspot}-{ticket},{lat + lat_offset},{lon + lon_offset},NO PARKING,{timestamp},V{ticket},A"
            )
    return "\n".join(lines)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("city")
    (root / "police_violation_anonymized_1.csv").write_text(generate_export_csv())
    cli.main(["run", str(root / "out"), "--csv", str(root), "--units", "2"], spark)
    return root / "out"


@pytest.fixture
def folder(finished, tmp_path):
    return shutil.copytree(finished, tmp_path / "out")


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_run_rejects_folder_with_unrelated_data_before_writing(spark, tmp_path):
    (tmp_path / "routes").mkdir()
    (tmp_path / "routes" / "buses.txt").write_text("line 7")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(SystemExit, match="routes holds other data"):
        cli.main(["run", str(tmp_path), "--csv", str(tmp_path)], spark)
    with pytest.raises(FileExistsError):
        RunFolder(spark, str(tmp_path)).save(
            stops=spark.range(1), routes=spark.range(1)
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_output_is_overwritten_after_failed_first_write(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    with pytest.raises(Exception, match="cut short"):
        run.save(
            routes=spark.range(1).selectExpr("int(raise_error('cut short')) AS id")
        )
    assert (tmp_path / "routes").exists() and not run.has("routes")
    run.save(routes=spark.range(2))
    assert collect_sorted_rows(run.load("routes")) == [(0,), (1,)]


def test_run_saves_tables_csv_histograms_with_headers_and_json_stats(spark, finished):
    row_counts = dict(
        collect_sorted_rows(
            runs.table_inventory(RunFolder(spark, str(finished))),
            "table_name",
            "row_count",
        )
    )
    assert [
        row_counts[name] for name in ("events", "cells", "hotspots", "routes", "stops")
    ] == [
        69,
        24,
        6,
        2,
        6,
    ]
    assert (
        next(finished.glob("hour_counts/v1/*.csv"))
        .read_text()
        .startswith("hour,violation_events\n")
    )
    cleaning_stats, scoring_stats = (
        json.loads(next(finished.glob(f"{stage}_stats/v1/part-*.json")).read_text())
        for stage in ("cleaning", "scoring")
    )
    assert (
        cleaning_stats["extra_columns"] == ["shift"]
        and "location" in cleaning_stats["missing_columns"]
    )
    assert cleaning_stats["validation_lag_median_hours"] is None
    assert (
        scoring_stats["weights"]["centrality"] == 0.35
        and scoring_stats["top_hotspot"]["rank"] == 1
    )


def test_rerun_is_idempotent(spark, finished, folder, capsys):
    cli.main(
        ["run", str(folder), "--table", str(finished / "records"), "--units", "2"],
        spark,
    )
    assert list(json.loads(capsys.readouterr().out)) == list(runs.STAGE_NAMES)
    first_run = RunFolder(spark, str(finished))
    second_run = RunFolder(spark, str(folder))
    for name in (name for stage in runs.STAGES for name in stage.tables):
        assert_rows_equal(
            collect_sorted_rows(second_run.load(name)),
            collect_sorted_rows(first_run.load(name)),
        )


def test_stage_failure_aborts_run_and_preserves_upstream_outputs(spark, folder):
    with pytest.raises(SystemExit, match="no hotspots"):
        cli.main(
            [
                "run",
                str(folder),
                "--stages",
                "clustering",
                "scoring",
                "--min-samples",
                "9",
            ],
            spark,
        )
    run = RunFolder(spark, str(folder))
    assert [stage.name for stage in runs.finished_stages(run)] == [
        "cleaning",
        "features",
    ]
    assert run.load("cells").count() == 24
    for command in (["dashboard", str(folder)], ["what-if", str(folder), "0"]):
        with pytest.raises(SystemExit, match="outputs of clustering .* stale"):
            cli.main(command, spark)


def test_resume_replaces_stale_outputs_and_keeps_settings(spark, folder):
    run = RunFolder(spark, str(folder))
    assert runs.resume(run) == []
    cli.main(["run", str(folder), "--stages", "scoring"], spark)
    mtimes_before = get_file_mtimes(folder / "ranked_hotspots")
    assert runs.resume(run) == ["patrols"]
    assert get_file_mtimes(folder / "ranked_hotspots") == mtimes_before
    assert run.load("routes").count() == 2


def test_single_stage_runs_with_settings_file(spark, folder, tmp_path, capsys):
    (tmp_path / "city.json").write_text('{"top_k": 4}')
    cli.main(["patrols", str(folder), "--settings", str(tmp_path / "city.json")], spark)
    (stats,) = json.loads(capsys.readouterr().out).values()
    assert (stats["top_k"], stats["units"]) == (4, 2)
    assert RunFolder(spark, str(folder)).load("stops").count() == 4


def test_resume_replaces_partially_written_outputs(spark, folder):
    (folder / "stops" / "v1" / "_schema.json").write_text("")
    run = RunFolder(spark, str(folder))
    with pytest.raises(MissingOutputError, match="stops"):
        Dashboard.load(run)
    cli.main(["resume", str(folder)], spark)
    assert set(
        collect_sorted_rows(runs.table_inventory(run), "stage", "written_by_run")
    ) == {
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 2),
    }


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["resume"], "no finished events table"),
        (["run"], "needs a source"),
        (["run", "--stages", "scoring", "--"], "hotspots"),
        (["stream", "cell-hours"], "needs --records"),
    ],
)
def test_missing_inputs_raise_clear_errors(spark, tmp_path, command, message):
    with pytest.raises(SystemExit, match=message):
        cli.main([*command, str(tmp_path)], spark)


def test_dashboard_shows_every_panel(spark, finished, capsys):
    cli.main(["dashboard", str(finished)], spark)
    output = capsys.readouterr().out
    assert all(
        substring in output
        for substring in (
            "headlines",
            "closure_action_rate_pct",
            "Route 2",
            "top_offenders",
        )
    )


def test_long_panels_are_not_truncated(spark, folder, capsys):
    columns = "concat('plate-', id) AS vehicle_number", "id AS violation_records"
    offenders_df = spark.range(100).selectExpr(*columns)
    RunFolder(spark, str(folder)).save(offenders=offenders_df)
    cli.main(["dashboard", str(folder)], spark)
    assert capsys.readouterr().out.count("plate-") == 100


def test_headline_metrics_for_synthetic_export(spark, finished):
    headlines_df = Dashboard.load(RunFolder(spark, str(finished))).headlines()
    # The hotspots have 4, 7, 10, 13, 16 and 19 tickets: one per plate, hourly from hour 0.
    daytime_pct = 100 * (1 + 4 + 7 + 9) / 69
    overnight_pct = 100 * (4 + 7 + 4 * 8) / 69
    assert_rows_equal(
        collect_sorted_rows(headlines_df),
        [(69, 0, None, 7, daytime_pct, overnight_pct, 0, 2, 30, 0)],
    )


def test_what_if_uses_saved_ranking_and_is_read_only(spark, finished, capsys):
    run = RunFolder(spark, str(finished))
    mtimes_before = get_file_mtimes(finished)
    ranking = collect_sorted_rows(
        run.load("ranked_hotspots"), "rank", "cluster_id", "impact_score"
    )
    _, removed_id, score = ranking[1]
    panels = build_what_if_panels(run, removed_id)
    assert collect_sorted_rows(
        panels["removed_burden"], "cluster_id", "impact_score"
    ) == [(removed_id, score)]
    leaderboard = collect_sorted_rows(panels["leaderboard"], "place", "rank")
    assert leaderboard == [(1, 1), (2, 3), (3, 4), (4, 5), (5, 6)]
    markers = collect_sorted_rows(panels["score_map"], "rank", "band", "marker_radius")
    assert (len(markers), markers[0], markers[-1]) == (
        5,
        (1, "high", 22),
        (6, "low", 6),
    )
    cli.main(["what-if", str(finished), str(removed_id)], spark)
    assert "removed_burden" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="not among the top 50"):
        cli.main(["what-if", str(finished), "99"], spark)
    assert get_file_mtimes(finished) == mtimes_before


def test_interrupted_and_retried_refresh_matches_full_recompute(
    spark, folder, tmp_path, monkeypatch
):
    run = RunFolder(spark, str(folder))
    full_run = RunFolder(spark, str(tmp_path / "whole"))
    ranks_before = collect_sorted_rows(
        run.load("ranked_hotspots"), "cluster_id", "rank"
    )
    # Deliver a new southernmost hotspot, which gets cluster ID 0, and an already loaded ticket.
    corners = [(lat, lon) for lat in (12.7507, 12.7508) for lon in (77.4007, 77.4008)]
    new_tickets = [
        {"id": f"new{n}", "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(corners * 10)
    ]
    delivery_df = updates(spark, 1, *new_tickets, {"id": "0-0"})
    original_save = formats.save

    def fail_on_offenders_save(df, path, *args, **kwargs):
        original_save(df, path, *args, **kwargs)
        if "offenders/v1/_deliveries/layer=" in path:
            Path(path, formats.SCHEMA_FILE).write_text("")
            raise OSError("the disk is full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk is full"):
        patch.setattr(formats, "save", fail_on_offenders_save)
        recurring.refresh_run(run, delivery_df.where("update_order < 120"))
    assert len(runs.finished_stages(run)) == 1
    recurring.refresh_run(run, delivery_df.where("update_order < 130"))
    columns = (
        "cluster_id",
        "overlapped_hotspots",
        "previous_cluster_id",
        "previous_rank",
    )
    expected_changes = [
        (0, 0, None, None),
        *((old_id + 1, 1, old_id, rank) for old_id, rank in ranks_before),
    ]
    assert collect_sorted_rows(run.load("rank_changes"), *columns) == expected_changes

    delivery_df.write.parquet(str(tmp_path / "delivery"))
    command = ["refresh", str(folder), "--updates", str(tmp_path / "delivery")]
    cli.main(command, spark)
    mtimes_after_refresh = get_file_mtimes(folder)
    cli.main(command, spark)
    assert get_file_mtimes(folder) == mtimes_after_refresh

    new_records_df = delivery_df.selectExpr(
        "'z' AS file_name", "update_order AS record_no", *SOURCE_COLUMNS
    )
    run.load("records").drop("stored_name").union(new_records_df).write.parquet(
        str(tmp_path / "everything")
    )
    runs.run_stages(
        full_run,
        runs.load_last_settings(run),
        runs.table_source(str(tmp_path / "everything")),
    )
    for name in (name for stage in runs.STAGES[1:] for name in stage.tables):
        assert_rows_equal(
            collect_sorted_rows(run.load(name)),
            collect_sorted_rows(full_run.load(name)),
        )
    assert_rows_equal(
        *(
            collect_sorted_rows(Dashboard.load(run_folder).headlines())
            for run_folder in (run, full_run)
        )
    )


@pytest.mark.parametrize("query", ["refresh_hotspot_ranking"])
def test_refreshed_ranking_matches_full_recompute(ask, answers, data_dir, query):
    full_oracle = DuckDbOracle(data_dir, updates_as_records=True)
    ranking_sql = """SELECT cluster_id, rank, h.impact_score, point_count, grid_cell_count, route_id,
                        stop_order
                 FROM score_hotspots h LEFT JOIN patrol_stops USING (cluster_id)"""
    cells_sql = "SELECT grid_row, grid_col, cluster_id, rank FROM cluster_cells JOIN score_hotspots"
    old_cells, new_cells = (
        oracle.rows(
            f"{cells_sql} USING (cluster_id)", ["cluster_cells", "score_hotspots"]
        )
        for oracle in (answers, full_oracle)
    )
    old_cells, expected = {row[:2]: row[2:] for row in old_cells}, []
    for row in full_oracle.rows(ranking_sql, ["score_hotspots", "patrol_stops"]):
        overlaps = Counter(
            old_cells[cell[:2]]
            for cell in new_cells
            if cell[2] == row[0] and cell[:2] in old_cells
        )
        previous_hotspot = max(sorted(overlaps), key=overlaps.get, default=(None, None))
        expected.append((*row[:5], len(overlaps), *previous_hotspot, *row[5:]))
    assert_rows_equal(collect_sorted_rows(ask(query)), expected)


def test_queries_can_be_listed_and_saved(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "label_inventory: Every offence label" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "label_inventory",
            data_dir,
            "--out",
            str(tmp_path / "labels"),
            "--format",
            "csv",
        ],
        spark,
    )
    assert next(tmp_path.glob("labels/*.csv")).read_text().startswith("label,mentions")
