"""Test reports against hand-computed results on synthetic rows and figures from a published run."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from kerbscope.activity import drill_down
from kerbscope.cleaning.events import clean_events
from kerbscope.cleaning.profiles import profile_device_quality
from kerbscope.dashboard import map_layers, what_if
from kerbscope.features.cells import ALL_MEASURES
from kerbscope.features.positions import build_heatmap_pyramid
from kerbscope.features.time_counts import compute_day_part_shares, summarize_features
from kerbscope.hotspots.clustering import (
    summarize_clustering,
    sweep_parameters,
    aggregate_hotspots,
)
from kerbscope.offenders.vehicles import reoffence_gaps, repeat_offenders
from kerbscope.operators.frames import assign, materialise
from kerbscope.patrols import coverage, routes
from kerbscope.patrols.effort import effort_by_hour
from kerbscope.plans.recurring import rank_changes
from kerbscope.plans.study import Study
from kerbscope.scoring import impact
from kerbscope.scoring.backtest import ranking_backtest
from kerbscope.settings import DEFAULTS
from kerbscope.validation.response import station_response_report
from tests.helpers import assert_rows_equal, records, collect_sorted_rows, table

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))

# Distance in km spanned by 0.01 degrees of latitude.
STEP_KM = 1.1119492664455875


def make_ticket(row, col, time, plate, station, **extra_fields):
    """Build a ticket record at a position given in grid cell units."""
    return {
        "latitude": row * 0.0015,
        "longitude": col * 0.0015,
        "created_datetime": f"2025-{time}:00:00",
        "vehicle_number": plate,
        "police_station": station,
        **extra_fields,
    }


def make_corner_tickets(row, offset, times, plates, station):
    """Build one ticket in each of the four cells at the north-east corner of cell (row, 51648)."""
    offsets = [
        (north, east) for north in (-offset, offset) for east in (-offset, offset)
    ]
    return [
        make_ticket(row + 0.5 + north, 51648.5 + east, time, plate, station)
        for (north, east), time, plate in zip(offsets, times, plates)
    ]


@pytest.fixture(scope="module")
def town(spark):
    """Return a study with two hotspots and one noise point.

    The dense southern hotspot has tickets 10 m apart, in March and April. The sparse northern
    hotspot has tickets 100 m apart (140 m diagonally), in March only.
    """
    two_violations = {"violation_type": '["NO PARKING", "DOUBLE PARKING"]'}
    raw_df = records(
        spark,
        *make_corner_tickets(
            8640, 0.03, ["03-03 10", "03-04 02", "03-05 02", "03-10 20"], "AAAB", "S"
        ),
        *make_corner_tickets(8640, 0.03, ["04-07 02"] * 4, "AABC", "S"),
        *make_corner_tickets(8656, 0.3, ["03-03 10"] * 4, "ADEF", "N"),
        make_ticket(8700, 51648, "03-03 08", "G", None, **two_violations),
    )
    return Study(materialise(clean_events(raw_df)), measures=ALL_MEASURES)


@pytest.fixture(scope="module")
def ranked(spark):
    """Return three hotspots on one meridian; the one with the most events ranks last."""
    schema = """rank long, cluster_id long, centroid_lat double, point_count long,
                daytime_count long, density_norm double, centrality_norm double"""
    rows = [(1, 7, 13.0, 400, 40, 0.2, 1.0), (2, 8, 13.01, 100, 0, 0.0, 0.8)]
    return assign(
        table(spark, schema, [*rows, (3, 9, 13.05, 9500, 460, 1.0, 0.0)]),
        centroid_lon="77.5D",
        impact_score="0.25D * density_norm + 0.35D * centrality_norm",
        capacity_loss_norm="0D",
        recurrence_norm="0D",
        distinct_days="10 * rank",
        betweenness_centrality="centrality_norm / 2",
        capacity_loss_proxy="1.5D",
        no_junction_share="0.25D",
    )


def test_feature_and_clustering_summaries(town):
    summary_df = summarize_features(town.cells, repeat_offenders(town.events))
    assert_rows_equal(
        collect_sorted_rows(summary_df), [(9, 7, 1, 6, 500 / 14, 600 / 14, 100 / 14)]
    )
    actual = collect_sorted_rows(summarize_clustering(town.clustered_cells))
    assert actual == [("DBSCAN_haversine", 0.12, 3, 9, 8, 1, 2)]


def test_parameter_sweep_shows_when_sparse_hotspot_is_detected(town):
    neither = (0, 0, 0, 9, 0, 0)
    dense_only = (1, 4, 4, 5, 4, 8)
    both = (2, 8, 8, 1, 4, 12)
    outcomes = {
        80: (dense_only, dense_only),
        120: (both, dense_only),
        160: (both, both),
        200: (both, both),
    }
    assert collect_sorted_rows(sweep_parameters(town.cells)) == [
        (radius, min_samples, *outcome)
        for radius, pair in outcomes.items()
        for min_samples, outcome in zip((3, 4, 5), (*pair, neither))
    ]


def test_pyramid_levels_merge_tiles_and_preserve_total_count(town):
    columns = (
        "level",
        "violation_count",
        "unique_vehicles",
        "dominant_violation",
        "tile_row",
    )
    tiles = collect_sorted_rows(
        build_heatmap_pyramid(town.events), *columns, "latitude"
    )
    for level, tile_count in enumerate([9, 3, 3, 3, 3, 2]):
        event_counts = [tile[1] for tile in tiles if tile[0] == level]
        assert (len(event_counts), sum(event_counts)) == (tile_count, 14)
    centre_lat = (8 * 8640.5 + 4 * 8656.5) / 12 * 0.0015
    top_level_tiles = [
        (5, 2, 1, "DOUBLE PARKING", 271, 13.05),
        (5, 12, 6, "NO PARKING", 270, centre_lat),
    ]
    assert_rows_equal(tiles[-2:], top_level_tiles)


def test_each_month_and_station_is_ranked_independently(town):
    columns = (
        "rank",
        "cluster_id",
        "point_count",
        "capacity_loss_proxy",
        "impact_score",
    )
    assert_rows_equal(
        collect_sorted_rows(town.per_month().ranked, "month", *columns),
        [
            (MARCH, 1, 0, 4, 8 / 7, 0),
            (MARCH, 2, 1, 4, 8 / 7, 0),
            (APRIL, 1, 0, 4, 8 / 7, 0),
        ],
    )
    station_ranks_df = town.per(police_station="police_station").ranked
    assert_rows_equal(
        collect_sorted_rows(station_ranks_df, "police_station", *columns),
        [("N", 1, 0, 4, 8 / 7, 0), ("S", 1, 0, 8, 8 / 7, 0)],
    )


def test_kerb_level_grid_detects_hotspot_within_single_cell(spark):
    grid_rows = (8640, 8640, 8640.1, 8640.2, 8640.4)
    raw_df = records(
        spark, *(make_ticket(row, 51648, "03-03 10", "A", "S") for row in grid_rows)
    )
    study = Study(clean_events(raw_df), measures=())
    columns = ("point_count", "grid_cell_count", "centroid_lat", "spatial_extent_km")
    actual = collect_sorted_rows(study.at_kerb_level().hotspots, *columns)
    assert_rows_equal(actual, [(4, 3, 8640.1 * 0.0015, 0.0003 * 111)])
    assert study.cells.count() == 1


def test_cell_aggregates_overcount_vehicles_and_undercount_days(town):
    assert collect_sorted_rows(
        drill_down.compute_exact_distinct_counts(town.tagged_events, town.hotspots)
    ) == [
        (0, 8, 3, 5, "NO PARKING", 8, 6, 2),
        (1, 4, 4, 1, "NO PARKING", 4, 4, 1),
    ]


def test_watch_list_includes_only_citywide_chronic_offenders(town):
    watch_list_df = drill_down.build_chronic_watch_list(
        town.tagged_events, replace(DEFAULTS, chronic_records=2)
    )
    assert collect_sorted_rows(watch_list_df) == [
        (0, 1, "A", 5, 6, datetime(2025, 4, 7, 2)),
        (0, 2, "B", 2, 2, datetime(2025, 4, 7, 2)),
        (1, 1, "A", 1, 6, datetime(2025, 3, 3, 10)),
    ]


def test_weekly_trend_uses_calendar_weeks_not_row_offsets(town):
    week_1 = date(2025, 3, 3)
    week_2 = date(2025, 3, 10)
    week_6 = date(2025, 4, 7)
    assert collect_sorted_rows(drill_down.compute_weekly_trend(town.tagged_events)) == [
        (0, week_1, 3, 3, 0, 0.75),
        (0, week_2, 1, 1, 3, 1.0),
        (0, week_6, 4, 1, 0, 1.0),
        (1, week_1, 4, 1, 0, 1.0),
        (1, week_2, 0, 0, 4, 1.0),
        (1, week_6, 0, 0, 0, 0.0),
    ]


def test_reoffence_gaps_use_event_time_not_arrival_order(spark):
    raw_df = records(
        spark,
        {"created_datetime": "2025-03-04 10:00:00", "latitude": 13.01},
        {},
        {"created_datetime": None},
        {"created_datetime": "2025-03-03 10:30:00"},
        {"vehicle_number": "V2"},
    )
    assert_rows_equal(
        collect_sorted_rows(reoffence_gaps(clean_events(raw_df))),
        [(1, "V1", 3, 4, 23.5, STEP_KM, False), (4, "V1", 2, 2, 0.5, 0, True)],
    )


def test_record_failing_multiple_quality_checks_counts_as_invalid_once(spark):
    raw_df = records(
        spark,
        {"device_id": "D", "violation_type": "[]", "latitude": float("nan")},
        {"device_id": "D", "latitude": 0.0, "created_datetime": "soon"},
        {"device_id": "D"},
        {"device_id": "D"},
        {"vehicle_number": None},
    )
    actual = collect_sorted_rows(profile_device_quality(raw_df))
    assert actual == [(None, 1, 0, 0, 0, 0, 1, 100), ("D", 4, 1, 1, 1, 1, 0, 50)]


def test_station_medians_use_records_not_monthly_aggregates(spark):
    def make_validated_record(station, month, delay_hours):
        hours = {"created_datetime": 0, "validation_timestamp": delay_hours}
        timestamps = {
            name: f"2025-0{month}-03 {hour:02d}:00:00" for name, hour in hours.items()
        }
        return {"police_station": station, **timestamps}

    raw_df = records(
        spark,
        *(make_validated_record("S", 3, delay_hours) for delay_hours in (1, 2, 3)),
        make_validated_record("S", 4, 10),
        {"closed_datetime": "yes"},
    )
    assert collect_sorted_rows(station_response_report(raw_df)) == [
        ("city", None, None, 5, 20, 0, 80, 4, 2.5, 4),
        ("station", None, None, 1, 100, 0, 0, 0, None, None),
        ("station", "S", None, 4, 0, 0, 100, 4, 2.5, 4),
        ("station_month", None, MARCH, 1, 100, 0, 0, 0, None, None),
        ("station_month", "S", MARCH, 3, 0, 0, 100, 3, 2, 2),
        ("station_month", "S", APRIL, 1, 0, 0, 100, 1, 10, 10),
    ]


def test_overlapping_duties_are_merged_and_end_time_is_exclusive(spark, either_plan):
    def make_duty(device_id, station, start, end):
        return device_id, station, f"2025-03-{start}:00", f"2025-03-{end}:00"

    def make_record(device_id, time, **extra_fields):
        return {
            "device_id": device_id,
            "created_datetime": f"2025-03-{time}:00",
            **extra_fields,
        }

    duties_df = table(
        spark,
        "device_id string, police_station string, started_at string, ended_at string",
        [
            *[make_duty("D", "S", "03 23:30", "04 00:30")] * 2,
            make_duty("D", "S", "04 00:15", "04 00:45"),
            make_duty("D", "S", "04 00:45", "04 01:15"),
            make_duty("E", "S", "04 00:00", "04 00:30"),
            make_duty("D", None, "03 01:00", "05 01:30"),
            make_duty("D", "reversed", "04 02:00", "04 01:00"),
            make_duty(None, "no device", "04 01:00", "04 02:00"),
        ],
    )
    raw_df = records(
        spark,
        make_record("D", "03 23:30", violation_type='["NO PARKING", "DOUBLE PARKING"]'),
        *[make_record("D", "04 00:45")] * 3,
        make_record("D", "04 01:15"),
        make_record("E", "04 00:40"),
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(effort_by_hour(duties_df, clean_events(raw_df)))
    }
    assert actual == {
        **{("S", hour): (0, 0, None) for hour in range(24)},
        **{(None, hour): (2, 0, 0) for hour in range(24)},
        **{("S", 23): (0.5, 1, 2), ("S", 0): (1.5, 3, 2), ("S", 1): (0.25, 0, 0)},
        **{(None, 23): (2, 1, 0.5), (None, 0): (2, 3, 1.5), (None, 1): (2.5, 1, 0.4)},
    }


def test_leaderboard_is_limited_to_top_n(ranked):
    assert_rows_equal(
        collect_sorted_rows(what_if.leaderboard(ranked, places=2)),
        [(1, 7, 0.4, 400, 0.5, 1.5, 10, 0.25), (2, 8, 0.28, 100, 0.4, 1.5, 20, 0.25)],
    )


def test_both_rankings_have_equal_coverage_when_all_hotspots_are_patrolled(ranked):
    assert_rows_equal(
        collect_sorted_rows(coverage.coverage_curve(ranked)),
        [
            (1, 0.4, 0.25, 1.6, 0, 400),
            (2, 0.68, 0.65, 68 / 65, 1, 500),
            (3, 0.93, 0.93, 1, 3, 10_000),
        ],
    )


def test_weight_sensitivity_rank_changes_sum_to_zero(ranked):
    sensitivity_df = impact.weight_sensitivity(
        ranked, impact.alternative_weightings(DEFAULTS.weights)
    )
    expected = {
        "density_only": [(0.2, 1), (0, 1), (1, -2)],
        "no_capacity_loss": [(0.4, 0), (0.28, 0), (0.25, 0)],
        "no_centrality": [(0.05, 1), (0, 1), (0.25, -2)],
        "no_density": [(0.35, 0), (0.28, 0), (0, 0)],
        "no_recurrence": [(0.4, 0), (0.28, 0), (0.25, 0)],
    }
    assert_rows_equal(
        collect_sorted_rows(
            sensitivity_df, "weighting", "cluster_id", "score", "places_lost"
        ),
        [
            (name, cluster_id, *row)
            for name, rows in expected.items()
            for cluster_id, row in enumerate(rows, 7)
        ],
    )


def test_blind_spots_are_hotspots_below_citywide_daytime_share(ranked):
    cells_df = ranked.selectExpr("daytime_count", "point_count AS violation_count")
    assert_rows_equal(
        collect_sorted_rows(impact.daytime_blind_spots(ranked, cells_df)),
        [(8, 1, 2, 0.28, 100, 0, 0, 5, 5), (9, 2, 3, 0.25, 9500, 460, 460 / 95, 5, 15)],
    )


def test_density_layer_clamps_marker_radius_and_centres_on_all_hotspots(ranked):
    columns = ("cluster_id", "marker_radius", "caption", "center_lat")
    expected = [
        (7, 5, "Cluster 7: 400 events", 13.02),
        (9, 22, "Cluster 9: 9500 events", 13.02),
    ]
    assert_rows_equal(
        collect_sorted_rows(
            map_layers.build_density_layer(ranked, markers=2), *columns
        ),
        expected,
    )
    assert collect_sorted_rows(
        map_layers.build_density_layer(ranked), "marker_radius"
    ) == [(4,), (5,), (22,)]


def test_what_if_layers_recompute_bands_and_centre_per_scenario(spark, ranked):
    selections_df = table(
        spark, "scenario_id long, list_position int", [(1, 1), (1, 1), (2, None)]
    )
    columns = ("scenario_id", "rank", "band", "marker_radius", "center_lat")
    assert_rows_equal(
        collect_sorted_rows(
            map_layers.build_what_if_layers(ranked, selections_df), *columns
        ),
        [
            (1, 2, "high", 22, 13.03),
            (1, 3, "low", 6, 13.03),
            (2, 1, "high", 22, 13.02),
            (2, 2, "low", 9.2, 13.02),
            (2, 3, "low", 6, 13.02),
        ],
    )


def test_routes_are_assigned_round_robin_and_start_at_mean_centre(ranked):
    assert_rows_equal(
        collect_sorted_rows(
            routes.route_stops(routes.plan_routes(ranked, replace(DEFAULTS, units=2)))
        ),
        [
            (1, 1, 7, 13.0, 77.5, 0.4, 2 * STEP_KM),
            (1, 2, 9, 13.05, 77.5, 0.25, 5 * STEP_KM),
            (2, 1, 8, 13.01, 77.5, 0.28, STEP_KM),
        ],
    )


def test_backtest_counts_events_in_previous_month_top_hotspots(spark):
    cells_df = table(
        spark,
        "month date, grid_row long, cluster_id long, violation_count long",
        [(MARCH, 1, 0, 5), (MARCH, 2, 1, 9), (MAY, 1, -1, 8)]
        + [
            (APRIL, row, -1, event_count)
            for row, event_count in [(1, 6), (2, 3), (3, 1)]
        ],
    )
    ranks = [(MARCH, 0, 1, 5), (MARCH, 1, 2, 9)]
    ranks = table(
        spark, "month date, cluster_id long, rank long, point_count long", ranks
    )
    backtest_df = ranking_backtest(
        assign(cells_df, grid_col="0L"), ranks, replace(DEFAULTS, top_k=1)
    )
    assert_rows_equal(collect_sorted_rows(backtest_df), [(APRIL, 10, 6, 3, 60, 30)])


def test_predecessor_is_matched_by_cell_overlap_with_ties_broken_by_lowest_id(
    spark, ranked
):
    schema = "grid_row long, grid_col long, cluster_id long"
    previous_df, current_df = (
        table(
            spark,
            schema,
            [(row, 0, cluster_id) for row, cluster_id in enumerate(cluster_ids)],
        )
        for cluster_ids in ([1, 2, 2, 3, 2, 4], [7, 7, 7, 8, 8, -1, 9])
    )
    stops_df = table(
        spark, "cluster_id long, route_id int, stop_order int", [(7, 1, 1)]
    )
    hotspots_df = assign(ranked, grid_cell_count="3L")
    changes_df = rank_changes(
        assign(previous_df, rank="10 - cluster_id"), current_df, hotspots_df, stops_df
    )
    assert collect_sorted_rows(changes_df, "cluster_id", *changes_df.columns[-5:]) == [
        (7, 2, 2, 8, 1, 1),
        (8, 2, 2, 8, None, None),
        (9, 0, None, None, None, None),
    ]


def test_formulas_reproduce_published_figures(spark):
    corners = [
        (12.99911567040715, 77.54875202532274),
        (13.000274183990005, 77.55000294279994),
    ]
    cells_df = table(spark, "latitude double, longitude double", corners)
    hotspot_df = aggregate_hotspots(
        assign(cells_df, cluster_id="0L", violation_count="1L")
    )
    norms = (0.4110127826941986, 0.15342137922151175, 1.0, 0.8333333333333334)
    hotspot_df = assign(
        hotspot_df,
        point_count="4183",
        distinct_days="126",
        no_junction_share="0D",
        **{name: f"{norm}D" for name, norm in zip(impact.FACTORS, norms)},
    )
    scored_df = impact.with_capacity_loss(hotspot_df, DEFAULTS, (), 1)
    scored_df = assign(scored_df, score=impact.weighted_score(DEFAULTS.weights))
    assert_rows_equal(
        collect_sorted_rows(
            scored_df, "spatial_extent_km", "capacity_loss_proxy", "score"
        ),
        [(0.18115407349568036, 9.485260770975056, 0.6501041381845187)],
    )

    ranked_rows = [(1, 0, 12.000538151263035, 1), (2, 1, 9.742751356046528, 2)]
    schema = "rank long, cluster_id long, impact_score double, point_count long"
    gain_df = coverage.coverage_gain(
        table(spark, schema, ranked_rows), replace(DEFAULTS, top_k=1)
    )
    assert_rows_equal(
        collect_sorted_rows(gain_df, "coverage_improvement_pct"),
        [(23.174016381063485,)],
    )

    schema = "daytime_count long, overnight_count long, evening_count long, violation_count long"
    shares_df = compute_day_part_shares(
        table(spark, schema, [(6905, 218_168, 101_509, 338_907)])
    )
    assert_rows_equal(
        collect_sorted_rows(shares_df),
        [(2.0374320978911618, 64.37400230741767, 29.951874703089636)],
    )
