"""Check approximate queries and models against exact results, invariants or holdout data."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from kerbscope.activity.drill_down import tag_events
from kerbscope.cleaning.events import clean_events
from kerbscope.features.cells import compute_cell_features
from kerbscope.hotspots.clustering import cluster_cells
from kerbscope.hotspots.density_peaks import cluster_by_peaks
from kerbscope.models import forecast, groupings, predictions
from kerbscope.models.unseen_daytime import estimate_unseen_daytime
from kerbscope.models.watched_daytime import estimate_unobserved_daytime_events
from kerbscope.network import centrality
from kerbscope.network.graph import hotspot_graph
from kerbscope.offenders import plates, sketches
from kerbscope.operators.frames import assign, materialise
from kerbscope.settings import Settings
from kerbscope.validation.response import estimate_lag_quantiles
from tests.helpers import assert_rows_equal, records, collect_sorted_rows, table

JULY_START = date(2025, 7, 1)


def area_under_curve(labels, scores):
    is_positive = labels.to_numpy(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("query", ["approx_distinct_counts"])
def test_distinct_estimates_are_within_five_percent(ask, answers, query):
    exact_rows = answers.rows(
        """SELECT ['station_month', 'station', NULL, 'city'][grouping(police_station, month) + 1],
                  police_station, month, count(*),
                  count(DISTINCT vehicle_number), count(DISTINCT id)
           FROM (SELECT *, date_trunc('month', created_datetime)::DATE AS month FROM clean_events)
           GROUP BY ROLLUP (police_station, month)""",
        ["clean_events"],
    )
    for actual, expected in zip(
        collect_sorted_rows(ask(query)), exact_rows, strict=True
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_sketches_count_empty_plate_but_not_null_id(spark):
    events_df = clean_events(records(spark, {"vehicle_number": "", "id": None}))
    estimates_df = sketches.estimate_distinct_counts(
        sketches.monthly_sketches(events_df)
    )
    assert (
        collect_sorted_rows(estimates_df, "approx_vehicles", "approx_records")
        == [(1, 0)] * 3
    )


@pytest.mark.parametrize("query", ["approx_lag_quantiles"])
def test_lag_quantile_rank_error_is_within_half_a_percent(ask, answers, query):
    lags_sql = """SELECT police_station, list_sort(list(lag_hours))
              FROM record_lags WHERE lag_hours IS NOT NULL GROUP BY 1"""
    exact_rows = answers.rows(lags_sql, ["record_lags"])
    for actual, (station, lag_hours) in zip(
        collect_sorted_rows(ask(query)), exact_rows, strict=True
    ):
        assert actual[:2] == (station, len(lag_hours))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[2:]):
            min_rank = max(math.floor((quantile - 0.005) * len(lag_hours)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(lag_hours) + 1), len(lag_hours)
            )
            assert lag_hours[min_rank - 1] <= estimate <= lag_hours[max_rank - 1]


def test_frequent_plates_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    plate_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 900 = 1 THEN 'just over'
                    WHEN id % 2100 = 2 THEN 'rare' ELSE string(id) END"""
    actual = collect_sorted_rows(
        plates.frequent_plates(
            spark.range(300_000).selectExpr(f"{plate_expr} AS vehicle_number")
        )
    )
    assert actual == [
        ("just over", pytest.approx(334, abs=150), 300_000),
        ("third", pytest.approx(100_000, abs=150), 300_000),
    ]
    assert (
        collect_sorted_rows(
            plates.frequent_plates(records(spark, {"vehicle_number": None}))
        )
        == []
    )


@pytest.mark.parametrize("query", ["approx_frequent_vehicles"])
def test_frequent_plate_counts_are_within_error_bounds(ask, answers, query):
    exact_counts = dict(
        answers.rows(
            "SELECT vehicle_number, count(vehicle_number) FROM violation_records GROUP BY 1"
        )
    )
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(ask(query))
    assert {plate for plate, count in exact_counts.items() if count > total / 1000} <= {
        row[0] for row in actual
    }
    for plate, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[plate] >= total / 2000
        assert abs(estimate - exact_counts[plate]) <= max(total / 2000, 1)


@pytest.mark.parametrize("query", ["sampled_silhouette"])
def test_sampled_silhouette_matches_exact_score_of_sample(ask, query):
    sample = ask("cluster_sample").to_pandas()
    points = (sample.latitude + 1j * sample.longitude).to_numpy()
    distance_sums = (
        pd.DataFrame(np.abs(points[:, None] - points)).groupby(sample.cluster_id).sum()
    )
    cluster_sizes = sample.cluster_id.value_counts()[distance_sums.index].to_numpy()[
        :, None
    ]
    is_member = distance_sums.index.to_numpy()[:, None] == sample.cluster_id.to_numpy()
    intra_dist = (
        distance_sums.to_numpy() / np.maximum(cluster_sizes - 1, 1) * is_member
    ).sum(axis=0)
    inter_dist = np.where(
        is_member, np.inf, distance_sums.to_numpy() / cluster_sizes
    ).min(axis=0)
    scores = np.where(
        intra_dist > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )
    (actual,) = ask(query).to_pandas().itertuples()
    assert actual.sampled_cells == len(sample) == min(actual.clustered_cells, 5000)
    assert actual.silhouette == pytest.approx(scores.mean(), abs=1e-9)


def test_centrality_sampled_from_a_third_of_nodes_is_close_to_exact(spark):
    rng = random.Random(0)
    rows = [(n, rng.gauss(13, 0.1), rng.gauss(77.5, 0.1)) for n in range(1500)]
    hotspots_df = materialise(
        table(spark, "cluster_id long, centroid_lat double, centroid_lon double", rows)
    )
    edges_df = materialise(hotspot_graph(hotspots_df))
    assert centrality.required_sample_size(1500, 0.0857, 0.05) == 500
    result = centrality.with_estimated_centrality(
        centrality.with_centrality(hotspots_df, edges_df), edges_df, error=0.0857
    ).toPandas()
    exact = result.betweenness_centrality
    estimate = result.betweenness_estimate
    assert 0 < (exact - estimate).abs().max() < 0.02
    assert estimate.sum() == pytest.approx(exact.sum(), rel=0.1)
    assert not estimate[exact == 0].any()


@pytest.mark.parametrize("query", ["approx_betweenness"])
def test_kerb_level_centrality_is_close_to_exact(ask, answers, query):
    centrality_sql = """SELECT cluster_id, point_count, betweenness_centrality
               FROM scoped_centrality WHERE scope = 'kerb'"""
    exact = np.array(answers.rows(centrality_sql, ["scoped_centrality"]))
    actual = np.array(collect_sorted_rows(ask(query)))
    assert 1e-9 < np.abs(actual - exact).max() <= 0.02
    assert actual[:, 2].sum() == pytest.approx(exact[:, 2].sum(), rel=0.1)


def test_required_sample_size_depends_on_error_and_plateaus_with_node_count():
    sample_sizes = [
        centrality.required_sample_size(nodes, 0.02, 0.05)
        for nodes in (1, 10, 10**6, 10**9)
    ]
    assert (
        sample_sizes[:2] == [1, 10]
        and 20_000 < sample_sizes[2] < sample_sizes[3] < 31_000
    )
    assert centrality.required_sample_size(10**9, 0.04, 0.05) == pytest.approx(
        sample_sizes[3] / 4, abs=1
    )


@pytest.mark.parametrize("query", ["shortened_patrol_routes"])
def test_shortened_routes_visit_the_same_hotspots_in_less_distance(ask, answers, query):
    planned = answers.rows("FROM requested_patrol_plans", ["requested_patrol_plans"])
    shortened = collect_sorted_rows(ask(query))
    for (*key, planned_km, shortened_km, route), (
        *expected_key,
        _,
        expected_km,
        planned_route,
    ) in zip(shortened, planned, strict=True):
        assert (
            key == expected_key
            and planned_km == pytest.approx(expected_km)
            and shortened_km <= planned_km
        )
        assert sorted(route.split(" -> ")) == sorted(planned_route.split(" -> "))
    assert sum(row[4] for row in shortened) < 0.95 * sum(row[3] for row in shortened)


@pytest.mark.parametrize("query", ["patrol_zones"])
def test_patrol_zones_are_compact_and_converged(ask, answers, query):
    cells = (
        answers.query("FROM build_features", ["build_features"])
        .to_pandas()
        .merge(ask(query).to_pandas())
    )
    points = (111 * cells.latitude + 102j * cells.longitude).to_numpy()
    centroids = (111 * cells.zone_lat + 102j * cells.zone_lon).to_numpy()
    weights = cells.violation_count.to_numpy()
    assert sorted(set(cells.zone_id)) == list(range(12))
    assert np.abs(points - centroids) == pytest.approx(
        np.abs(points[:, None] - np.unique(centroids)).min(axis=1), abs=1e-3
    )
    for centroid in np.unique(centroids):
        assert (
            abs(
                np.average(
                    points[centroids == centroid],
                    weights=weights[centroids == centroid],
                )
                - centroid
            )
            <= 0.1
        )
    squared_deviations = np.abs(points - np.average(points, weights=weights)) ** 2
    assert weights @ np.abs(points - centroids) ** 2 <= 0.15 * (
        weights @ squared_deviations
    )


@pytest.mark.parametrize("query", ["hotspot_time_profiles"])
def test_time_profiles_explain_more_variance_than_single_cluster(ask, answers, query):
    events = answers.query(
        "FROM hotspot_events WHERE cluster_id >= 0", ["hotspot_events"]
    ).to_pandas()
    counts = pd.crosstab(events.cluster_id, events.hour)
    shares = counts.div(counts.sum(axis=1), axis=0)
    actual = ask(query).to_pandas().set_index("cluster_id").sort_index()
    assert list(actual.timed_events) == list(counts.sum(axis=1))
    assert list(actual.peak_hour) == list(counts.idxmax(axis=1))
    centroids = shares.groupby(actual.profile_id).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2]
    assert distances[np.arange(len(actual)), actual.profile_id] == pytest.approx(
        actual.profile_distance
    )
    assert (distances.argmin(axis=1) == actual.profile_id).mean() >= 0.95
    assert (actual.profile_distance**2).sum() <= 0.93 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("query", ["predict_ticket_rejection"])
def test_rejection_model_generalises_to_holdout_tickets(ask, query):
    tickets = ask(query).to_pandas()
    assert tickets.id.is_unique and tickets.rejection_probability.between(0, 1).all()
    labelled = tickets.dropna()
    assert (
        area_under_curve(labelled.was_rejected, labelled.rejection_probability) >= 0.65
    )
    assert labelled.rejection_probability.mean() == pytest.approx(
        labelled.was_rejected.mean(), abs=0.05
    )


@pytest.mark.parametrize("query", ["predict_reoffence"])
def test_reoffence_model_generalises_to_holdout_month(ask, query):
    vehicles = ask(query).to_pandas()
    assert (
        vehicles.vehicle_number.is_unique
        and vehicles.reoffence_probability.between(0, 1).all()
    )
    assert area_under_curve(vehicles.reoffended, vehicles.reoffence_probability) >= 0.75
    assert (
        0.5 <= vehicles.reoffence_probability.mean() / vehicles.reoffended.mean() <= 2
    )


@pytest.mark.parametrize("query", ["forecast_cell_demand"])
def test_forecast_beats_seasonal_naive_baseline(ask, answers, query):
    forecasts = ask(query).to_pandas()
    daily_counts_sql = """SELECT grid_row, grid_col, event_date, count(*)
               FROM placed_events WHERE event_date IS NOT NULL GROUP BY ALL"""
    counts = {
        row[:3]: row[3] for row in answers.rows(daily_counts_sql, ["placed_events"])
    }
    assert len(forecasts) == 14 * len(
        {key[:2] for key in counts if key[2] < date(2025, 7, 18)}
    )
    for row, col, day, actual, baseline, _ in forecasts.itertuples(index=False):
        assert actual == counts.get((row, col, day), 0)
        assert baseline == counts.get(
            (row, col, day.replace(day=11 + (day.day - 18) % 7)), 0
        )
    model_error, baseline_error = (
        np.linalg.norm(forecasts[column] - forecasts.actual_events)
        for column in ("forecast_events", "baseline_events")
    )
    assert forecasts.forecast_events.ge(0).all() and model_error <= 0.9 * baseline_error
    assert forecasts.forecast_events.sum() == pytest.approx(
        forecasts.actual_events.sum(), rel=0.4
    )


def make_history_and_future_tickets():
    """Return tickets created before July and two alternative sets of July tickets."""
    history = [
        {
            "created_datetime": f"2025-{4 + n % 3:02d}-{1 + n % 28:02d} 10:00:00",
            "vehicle_number": f"V{n % 17 if n % 2 else n}",
            "device_id": f"D{n % 3}",
            "validation_status": "rejected" if n % 6 == 0 else "approved",
        }
        for n in range(60)
    ]
    july_ticket = {"created_datetime": "2025-07-01 00:00:00", "device_id": "never seen"}
    approved_tickets = [{**july_ticket, "validation_status": "approved"}]
    return (
        history,
        approved_tickets,
        [{**july_ticket, "validation_status": "rejected"}] * 9,
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda df: predictions.predict_rejection(df, JULY_START)
        .where("id = 'T61'")
        .drop("was_rejected"),
        lambda df: predictions.predict_reoffence(clean_events(df), JULY_START).drop(
            "reoffended"
        ),
        lambda df: forecast.forecast_cell_demand(clean_events(df), JULY_START).drop(
            "actual_events"
        ),
    ],
    ids=["rejection", "reoffence", "forecast"],
)
def test_future_data_does_not_leak_into_predictions(spark, predict):
    history, approved, rejected = make_history_and_future_tickets()
    first, second = (
        collect_sorted_rows(predict(records(spark, *history, *future)))
        for future in (approved, rejected)
    )
    assert first
    assert_rows_equal(first, second)


def test_models_return_predictions_without_training_examples(spark):
    raw_df = records(
        spark,
        {"created_datetime": "2025-06-30 10:00:00"},
        {"created_datetime": "2025-07-02 10:00:00"},
    )
    assert collect_sorted_rows(predictions.predict_rejection(raw_df, JULY_START)) == [
        ("T2", None, 0.5)
    ]
    assert collect_sorted_rows(
        predictions.predict_reoffence(clean_events(raw_df), JULY_START)
    ) == [("V1", 1, True, 0.5)]
    assert_rows_equal(
        collect_sorted_rows(
            forecast.forecast_cell_demand(clean_events(raw_df), JULY_START, 2),
            "forecast_events",
        ),
        [(1,), (1,)],
    )


def test_fit_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(predictions, "_MOST_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        predictions.predict_rejection(
            records(spark, *make_history_and_future_tickets()[0]), JULY_START
        )


def test_forecast_zero_fills_missing_days_but_ignores_outlier_timestamp(spark):
    monday_tickets = [
        {"created_datetime": f"2025-06-{day:02d} 10:00:00"} for day in range(2, 31, 7)
    ]
    raw_df = records(
        spark, *monday_tickets * 10, {"created_datetime": "2020-01-01 00:00:00"}
    )
    forecast_df = forecast.forecast_cell_demand(clean_events(raw_df), JULY_START, 7)
    actual = [
        count
        for _, count in collect_sorted_rows(
            forecast_df, "forecast_date", "forecast_events"
        )
    ]
    assert actual == pytest.approx([0, 0, 0, 0, 0, 0, 10], abs=0.05)


def test_cell_forecasts_sum_to_city_total_after_data_gap(spark):
    old_tickets = [
        {"created_datetime": f"2025-03-{day:02d} 10:00:00"} for day in range(1, 22)
    ]
    recent_ticket = {"created_datetime": "2025-06-30 10:00:00", "latitude": 12.8}
    raw_df = records(spark, *old_tickets * 10, *[recent_ticket] * 10)
    forecast_df = forecast.forecast_cell_demand(clean_events(raw_df), JULY_START, 7)
    totals = collect_sorted_rows(
        forecast_df.groupBy("forecast_date").sum("forecast_events")
    )
    assert [total for _, total in totals] == pytest.approx([10] * 7)


def test_density_peaks_separate_dense_clusters_and_detect_sparse_cluster(spark):
    def make_cluster(name, row, col, step, peak_count):
        offsets = [(north, east) for north in range(-2, 3) for east in range(-2, 3)]
        return [
            (
                name,
                row + step * n,
                col + step * e,
                peak_count // 2 ** max(abs(n), abs(e)),
            )
            for n, e in offsets
        ]

    noise_rows = [
        ("stray", 8800 + 17 * (n % 8), 51900 + 19 * (n // 8), 1) for n in range(64)
    ]
    rows = (
        make_cluster("west", 8600, 51600, 1, 400)
        + make_cluster("east", 8600, 51605, 1, 300)
        + make_cluster("suburb", 8700, 51700, 6, 24)
    )
    cells_df = table(
        spark,
        "name string, grid_row long, grid_col long, violation_count long",
        rows + noise_rows,
    )
    cells_df = assign(
        cells_df, latitude="grid_row * 0.0015D", longitude="grid_col * 0.0015D"
    )

    clusters_df = (
        cluster_by_peaks(cells_df)
        .groupBy("name", "cluster_id")
        .count()
        .where("count >= 20")
    )
    assert collect_sorted_rows(clusters_df, "name", "cluster_id") == [
        ("east", 1),
        ("stray", -1),
        ("suburb", 2),
        ("west", 0),
    ]
    fixed_radius_df = cluster_cells(cells_df, Settings(eps_km=1.1)).where(
        "name IN ('west', 'east')"
    )
    assert fixed_radius_df.select("cluster_id").distinct().count() == 1


@pytest.mark.parametrize("query", ["variable_density_hotspots"])
def test_variable_density_hotspots_cover_most_events_with_varying_radii(
    ask, answers, query
):
    hotspots = ask(query).to_pandas()
    ((event_count,),) = answers.rows(
        "SELECT count(*) FROM clean_events", ["clean_events"]
    )
    assert sorted(hotspots.cluster_id) == list(range(len(hotspots)))
    assert event_count / 2 < hotspots.point_count.sum() < event_count
    assert hotspots.local_radius_km.max() > 3 * hotspots.local_radius_km.min()


def test_unseen_daytime_estimate_recovers_holdout_event_counts(spark):
    # Synthetic patrols: one device per hotspot and hour, with more events at higher cluster IDs.
    visits_df = spark.range(3 * 24 * 100).selectExpr(
        "id % 3 AS cluster_id",
        "id % 3 * 100 AS grid_row",
        "0L AS grid_col",
        "'D' AS device_id",
        "int(id DIV 3 % 24) AS hour",
        "hour BETWEEN 9 AND 17 AS is_daytime",
        "date_from_unix_date(int(id DIV 72)) AS event_date",
        "pmod(hash(id), 2 + 2 * cluster_id + 2 * int(is_daytime)) AS more",
    )
    events_df = visits_df.selectExpr("*", "explode(sequence(0, more))")
    is_holdout = "is_daytime AND unix_date(event_date) % 4 > 0"
    holdout_counts = dict(
        collect_sorted_rows(events_df.where(is_holdout).groupBy("cluster_id").count())
    )
    for hotspot in estimate_unseen_daytime(
        events_df.where(f"NOT ({is_holdout})")
    ).collect():
        assert hotspot.unseen_daytime_events == pytest.approx(
            holdout_counts[hotspot.cluster_id], rel=0.1
        )
        assert (
            hotspot.unseen_low
            < holdout_counts[hotspot.cluster_id]
            < hotspot.unseen_high
        )


@pytest.mark.parametrize("query", ["unseen_daytime_from_tickets"])
def test_every_hotspot_has_daytime_estimate_within_its_interval(ask, answers, query):
    actual = ask(query)
    expected = answers.rows(
        "SELECT cluster_id, daytime_count FROM detect_hotspots", ["detect_hotspots"]
    )
    assert collect_sorted_rows(actual, "cluster_id", "daytime_events") == expected
    intervals = collect_sorted_rows(
        actual, "unseen_low", "unseen_daytime_events", "unseen_high"
    )
    assert all(0 <= low <= estimate <= high for low, estimate, high in intervals)


@pytest.mark.parametrize("query", ["estimate_unseen_daytime"])
def test_observed_daytime_matches_reference_and_predicts_holdout_days(
    ask, answers, query
):
    answers.assert_matches("watched_daytime", ask(query).select(range(6)))
    actual = ask(query).to_pandas()
    totals = actual.sum()
    pooled_rate = (totals.watched_events - totals.withheld_events) / (
        totals.watched_hours - totals.withheld_hours
    )
    model_error, baseline_error = (
        (estimate - actual.withheld_events).abs().sum()
        for estimate in (actual.withheld_estimate, pooled_rate * actual.withheld_hours)
    )
    assert (
        np.isfinite(actual.events_per_hour).all() and actual.events_per_hour.ge(0).all()
    )
    assert totals.withheld_estimate == pytest.approx(totals.withheld_events, rel=0.3)
    assert model_error <= 0.8 * baseline_error


def test_observed_daytime_matches_hand_computed_values(spark, either_plan):
    def estimate(*holdout_times):
        times = ["03 09:30", "03 10:30", "03 11:00", "04 09:00", *holdout_times]
        tickets = [{"created_datetime": f"2025-03-{time}:00"} for time in times]
        events_df = clean_events(records(spark, *tickets, {"latitude": 12.8}))
        cells_df = assign(
            compute_cell_features(events_df, measures=()),
            cluster_id="bigint(latitude < 12.9)",
        )
        cells_df = materialise(cells_df)
        return collect_sorted_rows(
            estimate_unobserved_daytime_events(
                tag_events(events_df, cells_df), cells_df, duties_df
            )
        )

    # Duty intervals: two that overlap, one spanning a day without events, one out of range
    # and one with a NaN radius.
    duty_rows = [
        ("03 08:00", "03 10:00", 13.0, 0.1),
        ("03 09:30", "03 11:00", 13.01, 1.5),
        ("03 17:30", "06 12:00", 13.0, 0.0),
        ("03 12:00", "03 13:00", 13.01, 1.0),
        ("03 14:00", "03 15:00", 13.0, math.nan),
    ]
    duties_df = table(
        spark, "a string, b string, latitude double, radius_km double", duty_rows
    )
    time_exprs = {
        "started_at": "'2025-03-' || a || ':00'",
        "ended_at": "'2025-03-' || b || ':00'",
    }
    duties_df = assign(duties_df, **time_exprs, device_id="'D'", longitude="77.5D")
    base_rows = estimate()
    extended_rows = estimate("04 17:59", "04 18:00")
    assert_rows_equal(
        [row[:6] for row in extended_rows],
        [(0, 11.5, 6.5, 4, 9, 2), (1, 0, 18, 0, 0, 0)],
    )
    assert_rows_equal(
        [row[6:] for row in base_rows], [row[6:] for row in extended_rows]
    )


def test_lag_quantiles_keep_null_station_and_drop_station_without_lags(spark):
    raw_df = records(
        spark,
        {"validation_timestamp": "2025-03-03 09:00:00"},
        {"police_station": "A", "validation_timestamp": "soon"},
    )
    assert collect_sorted_rows(estimate_lag_quantiles(raw_df)) == [
        (None, 1, -1.0, -1.0, -1.0)
    ]


@pytest.fixture
def three_spots(spark):
    """Return cells and tagged events for three locations: daytime, overnight and null timestamp.

    None of the events has a device ID.
    """
    times_by_lat = {
        12.8: "2025-03-03 10:00:00",
        12.9: "2025-03-03 02:00:00",
        13.0: None,
    }
    tickets = (
        {"latitude": lat, "created_datetime": time}
        for lat, time in times_by_lat.items()
    )
    events_df = clean_events(records(spark, *tickets))
    cells_df = assign(
        compute_cell_features(events_df, measures=()),
        cluster_id="bigint(rint(latitude * 10) - 128)",
    )
    return cells_df, tag_events(events_df, cells_df)


def test_small_input_gets_one_zone_and_profile_per_location(three_spots):
    cells_df, tagged_df = three_spots
    zones = collect_sorted_rows(groupings.patrol_zones(cells_df), "zone_id", "zone_lat")
    assert_rows_equal(zones, [(0, 12.8), (1, 12.9), (2, 13.0)])
    assert collect_sorted_rows(groupings.time_profiles(tagged_df)) == [
        (0, 1, 10, 0, 0.0),
        (1, 1, 2, 1, 0.0),
    ]


def test_only_hotspot_with_daytime_coverage_gap_has_unseen_events(three_spots):
    actual = collect_sorted_rows(
        estimate_unseen_daytime(three_spots[1]), "cluster_id", "unseen_daytime_events"
    )
    assert_rows_equal(actual, [(0, 0.0), (1, 9 / 15), (2, 0.0)])


def test_missing_device_hours_apply_to_night_patrols_but_not_cameras(spark):
    tickets_df = spark.range(90).selectExpr(
        "id % 3 AS cluster_id",
        "id % 3 * 100 + id % 2 AS grid_row",
        "0L AS grid_col",
        "IF(cluster_id = 0, 'camera', 'patrol') AS device_id",
        "2 AS hour",
        "false AS is_daytime",
        "date_from_unix_date(int(id DIV 3)) AS event_date",
    )
    actual = estimate_unseen_daytime(tickets_df)
    actual = collect_sorted_rows(
        actual, "cluster_id", "camera_events", "missing_device_hours", "unseen_high"
    )
    assert [row[:3] for row in actual] == [(0, 30, 0), (1, 0, 18), (2, 0, 18)]
    assert actual[0][3] == 0 < actual[1][3]


def test_density_peaks_label_isolated_cell_as_noise(three_spots):
    single_cell_df = three_spots[0].where("cluster_id = 0").drop("cluster_id")
    assert collect_sorted_rows(cluster_by_peaks(single_cell_df), "cluster_id") == [
        (-1,)
    ]
