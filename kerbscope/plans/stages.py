"""The five pipeline stages. Each reads the previous stage's outputs and overwrites its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.cleaning.events import (
    SOURCE_ORDER,
    clean_events,
    event_dedup_columns,
    clean_events_from_projection,
    with_recovery_flags,
)
from kerbscope.cleaning.profiles import (
    build_column_report,
    combine_column_reports,
    build_profile_from_sums,
    profile_sum_exprs,
)
from kerbscope.dashboard.map_layers import build_density_layer
from kerbscope.features.cells import compute_cell_features
from kerbscope.features.time_counts import (
    summarize_features,
    hour_histogram,
    weekday_histogram,
)
from kerbscope.functions.literals import text, string_array
from kerbscope.hotspots.clustering import (
    NoHotspotsError,
    cluster_cells,
    summarize_clustering,
    aggregate_hotspots,
)
from kerbscope.hotspots.quality import sampled_silhouette
from kerbscope.incremental.merges import DELIVERY_ORDER, as_delivery
from kerbscope.incremental.offenders import build_initial_offenders
from kerbscope.network.graph import hotspot_graph
from kerbscope.operators.frames import assign, materialise, row_count, with_scalars
from kerbscope.patrols.coverage import coverage_gain
from kerbscope.patrols.routes import plan_routes, route_stops, unit_summaries
from kerbscope.scoring.impact import score_hotspots, scoring_summary
from kerbscope.session import run_concurrently, task_rows
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources import formats
from kerbscope.sources.csv_exports import EXPORT_PATTERN, read_exports
from kerbscope.sources.run_folder import RunFolder
from kerbscope.sources.schema import UPDATE_SCHEMA, with_source_columns
from kerbscope.validation.response import (
    extract_follow_ups,
    compute_response_metrics,
    aggregate_follow_ups_by_lag,
)

EXPORT_ORDER = ("file_name", "record_no")

# Event columns read by the feature stage, in addition to the ordering columns.
FEATURE_INPUTS = (
    "id",
    "violation",
    "latitude",
    "longitude",
    "created_datetime",
    "vehicle_number",
    "vehicle_type",
    "police_station",
    "junction_name",
)


def load_exports(run: RunFolder, path: str, pattern: str = EXPORT_PATTERN) -> None:
    """Ingest a CSV file or folder into ``records``, ``overlong_records`` and ``file_report``."""
    exports = read_exports(run.spark, path, pattern)
    run.save(records=exports.records())
    run.save(file_report=exports.report(run.load("records")))
    run.save(overlong_records=exports.overlong(run.load("file_report")))


def clean_exports(
    run: RunFolder, settings: Settings, path: str, pattern: str = EXPORT_PATTERN
) -> None:
    """Stage 1: clean records from CSV exports, ordering the files by name."""
    load_exports(run, path, pattern)
    column_report = combine_column_reports(run.load("file_report"))
    _clean_records(run, settings, run.load("records"), column_report, path)


def clean_table(
    run: RunFolder, settings: Settings, path: str, updates: str | None = None
) -> None:
    """Stage 1: clean records from a Parquet table. Unexpected columns are reported, not rejected.

    Deliveries in the optional ``updates`` table are ordered after the base records.
    """
    records = run.spark.read.parquet(formats.resolve_data_folder(run.spark, path))
    column_report = build_column_report(records.drop(*arrival_order(records)))
    records = with_source_columns(records)
    if updates:
        updates_df = as_delivery(run.spark.read.schema(UPDATE_SCHEMA).parquet(updates))
        records = records.unionByName(updates_df, allowMissingColumns=True)
    _clean_records(run, settings, records, column_report, path)


def _clean_records(
    run: RunFolder,
    settings: Settings,
    records: DataFrame,
    columns: DataFrame,
    source: str,
) -> None:
    """Clean the records and save the events and cleaning statistics.

    The records are scanned twice: a narrow projection for statistics and deduplication, then all
    columns for the events. Full rows are shuffled only for small tables. A large table is scanned a
    third time instead, if its duplicates are too many to broadcast or their sort order has ties.
    """
    order_cols = arrival_order(records)
    sum_exprs = profile_sum_exprs(settings)
    projection = extract_follow_ups(
        records, settings, **sum_exprs, **event_dedup_columns(settings, order_cols)
    )
    projection = materialise(projection.drop("police_station", "month"))
    flagged = with_recovery_flags(records, settings)
    if row_count(projection) <= task_rows(run.spark):
        events = clean_events(flagged, settings, order_cols)
    else:
        events = clean_events_from_projection(flagged, projection, settings, order_cols)
    _, lag_totals = run_concurrently(
        run.spark,
        lambda: run.save(events=events),
        lambda: aggregate_follow_ups_by_lag(projection, *sum_exprs),
    )
    profile = build_profile_from_sums(lag_totals, run.load("events"))
    response_metrics = compute_response_metrics(lag_totals)
    source_info = assign(
        columns,
        parking_labels=string_array(sorted(settings.labels)),
        source=text(source),
    )
    run.save(cleaning_stats=with_scalars(profile, response_metrics, source_info))


def build_features(run: RunFolder, settings: Settings = DEFAULTS) -> None:
    """Stage 2: build grid cell features, offenders, and the hour and weekday histograms."""
    events = run.load("events")
    run.save(
        cells=compute_cell_features(events, settings),
        offenders=build_initial_offenders(events, settings, arrival_order(events)),
        hour_counts=hour_histogram(events, settings),
        weekday_counts=weekday_histogram(events, settings),
    )
    if last_layer := run.events().last_layer():
        # Write an empty layer to mark these deliveries as already counted for later refreshes.
        run.offenders().write(run.offenders().read().limit(0), last_layer)
    run.save(feature_stats=summarize_features(run.load("cells"), run.load("offenders")))


def detect_hotspots(run: RunFolder, settings: Settings = DEFAULTS) -> None:
    """Stage 3: cluster the cells into hotspots and build the density map layer.

    Raises:
        NoHotspotsError: If no clusters are found, in which case nothing is written.
    """
    clustered = materialise(cluster_cells(run.load("cells"), settings))
    hotspots = materialise(aggregate_hotspots(clustered))
    if row_count(hotspots) == 0:
        raise NoHotspotsError(
            f"No cell has {settings.min_samples} neighbours within {settings.eps_km} km, so there "
            "are no hotspots. Try a larger eps_km or a smaller min_samples."
        )
    silhouette = sampled_silhouette(clustered, settings)
    run.save(
        clustered_cells=clustered,
        hotspots=hotspots,
        density_map=build_density_layer(hotspots),
        clustering_stats=with_scalars(
            summarize_clustering(clustered, settings), silhouette
        ),
    )


def rank_hotspots(run: RunFolder, settings: Settings = DEFAULTS) -> None:
    """Stage 4: compute each hotspot's impact score and rank."""
    hotspots = materialise(run.load("hotspots"))
    edges = materialise(hotspot_graph(hotspots, settings))
    run.save(ranked_hotspots=score_hotspots(hotspots, edges, settings))
    run.save(
        scoring_stats=scoring_summary(run.load("ranked_hotspots"), edges, settings)
    )


def plan_patrols(run: RunFolder, settings: Settings = DEFAULTS) -> None:
    """Stage 5: plan each unit's route and stops, and measure the gain over a density baseline."""
    ranked = run.load("ranked_hotspots")
    routes = materialise(plan_routes(ranked, settings))
    run.save(
        routes=unit_summaries(routes, settings),
        stops=route_stops(routes),
        patrol_stats=coverage_gain(ranked, settings),
    )


def arrival_order(rows: DataFrame) -> Sequence[str]:
    """Return the columns that sort records by arrival. Later deliveries sort after all others."""
    delivery_cols = DELIVERY_ORDER if set(DELIVERY_ORDER) <= set(rows.columns) else ()
    for order_cols in (SOURCE_ORDER, EXPORT_ORDER):
        if set(order_cols) <= set(rows.columns):
            return (*delivery_cols, *order_cols)
    raise ValueError(
        f"Records need the columns {SOURCE_ORDER} or {EXPORT_ORDER} to give their order."
    )
