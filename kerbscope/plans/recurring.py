"""Incremental refresh of a completed run with later deliveries, and the resulting rank changes.

Only the new deliveries are cleaned. Cells, offenders and histograms are updated incrementally.
Clustering and later stages are recomputed, as their size is bounded by the map area. All refresh
state is stored alongside the delivered events, so rerunning the cleaning stage resets it.
"""

from __future__ import annotations

import hashlib
import json
from functools import partial

from pyspark.sql import DataFrame

from kerbscope.cleaning.events import EVENT_KEY, clean_events, with_recovery_flags
from kerbscope.features.cells import get_cell_columns
from kerbscope.features.fields import CELL_KEY, with_time_fields
from kerbscope.features.time_counts import summarize_features
from kerbscope.hotspots.clustering import drop_noise
from kerbscope.incremental.merges import DELIVERY_ORDER, as_delivery, build_event_index
from kerbscope.incremental.offenders import refresh_offenders
from kerbscope.incremental.refresh import open_cell_table, refresh_cells
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.plans import runs
from kerbscope.session import run_concurrently
from kerbscope.settings import Settings
from kerbscope.sources import formats, storage
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.run_folder import RunFolder

_HISTOGRAMS = {"hour_counts": "hour", "weekday_counts": "day_of_week"}


def refresh_run(run: RunFolder, updates: DataFrame) -> None:
    """Apply new deliveries to all outputs of a run and save ``rank_changes``.

    Safe to retry after a failure: nothing is double-counted, and ranks are still compared with the
    pre-refresh snapshot. Replaying already ingested deliveries is a no-op. Only the event count is
    updated in the cleaning statistics; the other values describe the initial load.

    Raises:
        MissingOutputError: If the original run did not complete.
    """
    spark = run.spark
    settings = runs.load_last_settings(run)
    events = run.events()
    state_path = f"{events.path}/refresh.json"
    snapshot_path = f"{events.path}/ranks_before"
    state = storage.read_json(spark, state_path) or {}
    incoming = with_recovery_flags(as_delivery(updates), settings)
    incoming = clean_events(incoming, settings, DELIVERY_ORDER)
    new_events = materialise(build_event_index(events).unseen(incoming, EVENT_KEY))

    if not state.get("is_open"):
        runs.require_finished(run)
        if state and row_count(new_events) == 0:
            return
        formats.save(_ranked_cells(run), snapshot_path)
        state = {"is_open": True, "since_layer": events.last_layer()}
        storage.write_text(spark, state_path, json.dumps(state))
    if row_count(new_events) or events.last_layer() > state["since_layer"]:
        steps = {stage.name: stage.step for stage in runs.STAGES}
        steps["cleaning"] = partial(_increment_event_count, added=new_events)
        steps["features"] = _update_features
        runs.run_steps(run, settings, steps)
    changes = rank_changes(
        formats.load(spark, snapshot_path),
        *map(run.load, ("clustered_cells", "ranked_hotspots", "stops")),
    )
    run.save(rank_changes=changes)
    storage.write_text(spark, state_path, json.dumps({"is_open": False}))


def rank_changes(
    previous_cells: DataFrame, clustered: DataFrame, ranked: DataFrame, stops: DataFrame
) -> DataFrame:
    """Match each hotspot to its patrol stop and the previous hotspot with the most shared cells.

    ``previous_cells`` holds the cells of the previous hotspots with their ``cluster_id`` and
    ``rank``. Ties are broken by the lowest id.
    """
    previous = previous_cells.selectExpr(
        *CELL_KEY, "cluster_id AS earlier_id", "rank AS earlier_rank"
    )
    overlaps = aggregate(
        lookup_join(drop_noise(clustered), previous, CELL_KEY),
        ["cluster_id", "earlier_id", "earlier_rank"],
        cells="count(*)",
    )
    predecessors = aggregate(
        overlaps,
        ["cluster_id"],
        met="count(*)",
        best="min(struct(-cells, earlier_id, earlier_rank))",
    )
    for lookup in (predecessors, stops.select("cluster_id", "route_id", "stop_order")):
        ranked = lookup_join(ranked, lookup, ["cluster_id"], "left")
    return ranked.selectExpr(
        "cluster_id",
        "rank",
        "impact_score",
        "point_count",
        "grid_cell_count",
        "coalesce(met, 0) AS overlapped_hotspots",
        "best.earlier_id AS previous_cluster_id",
        "best.earlier_rank AS previous_rank",
        "route_id",
        "stop_order",
    )


def _ranked_cells(run: RunFolder) -> DataFrame:
    cells = run.load("clustered_cells").select(*CELL_KEY, "cluster_id")
    ranks = run.load("ranked_hotspots").select("cluster_id", "rank")
    return lookup_join(cells, ranks, ["cluster_id"])


def _increment_event_count(
    run: RunFolder, settings: Settings, added: DataFrame
) -> None:
    events = run.events()
    if row_count(added):
        events.write(added)
    updated_stats = {"parking_violation_events": f"{build_event_index(events).rows()}L"}
    run.save(cleaning_stats=assign(run.load("cleaning_stats"), **updated_stats))


def _update_features(run: RunFolder, settings: Settings) -> None:
    events = run.events()
    # Stored aggregates are only valid for the grid size and time zone they were computed with.
    config_hash = hashlib.sha256(
        f"{settings.grid_size} {settings.time_zone}".encode()
    ).hexdigest()[:12]

    def update_cells() -> None:
        cells = open_cell_table(run.spark, f"{events.path}/cells-{config_hash}")
        refresh_cells(cells, events, settings)
        run.save(cells=cells.read().select(*get_cell_columns()))

    run_concurrently(
        run.spark,
        update_cells,
        partial(refresh_offenders, run.offenders(), events, settings),
        partial(
            _update_histograms, run, settings, f"{events.path}/hours-{config_hash}"
        ),
    )
    run.save(feature_stats=summarize_features(run.load("cells"), run.load("offenders")))


def _update_histograms(run: RunFolder, settings: Settings, path: str) -> None:
    events = run.events()
    counts = LayeredTable(run.spark, path)
    processed_layer = counts.last_layer()
    latest_layer = events.last_layer()
    batch = (
        events.read()
        if processed_layer is None
        else events.added(processed_layer, latest_layer)
    )
    fields = list(_HISTOGRAMS.values())
    counts.write(
        aggregate(with_time_fields(batch, settings), fields, events="count(*)"),
        latest_layer,
    )
    non_null_counts = counts.read().dropna()
    run.save(
        **{
            name: aggregate(non_null_counts, [field], violation_events="sum(events)")
            for name, field in _HISTOGRAMS.items()
        }
    )
