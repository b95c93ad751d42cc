"""Dashboard tables built from the saved outputs of a completed run."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from kerbscope.dashboard.map_layers import (
    MAX_SCORE_MARKERS,
    build_banded_layer,
    build_route_layer,
    build_score_layer,
)
from kerbscope.dashboard.what_if import (
    LEADERBOARD_SIZE,
    MAX_SELECTABLE_RANK,
    leaderboard,
)
from kerbscope.offenders.vehicles import top_offenders
from kerbscope.operators.frames import assign, with_scalars
from kerbscope.operators.joins import lookup_join
from kerbscope.plans.runs import require_finished
from kerbscope.sources.run_folder import RunFolder

_SCENARIO_COLUMNS = (
    "removed_score",
    "place",
    "on_leaderboard",
    "cluster_id",
    "rank",
    "centroid_lat",
    "centroid_lon",
    "impact_score",
    "point_count",
    "distinct_days",
    "betweenness_centrality",
    "capacity_loss_proxy",
    "no_junction_share",
)


@dataclass(frozen=True)
class Dashboard:
    """Saved outputs used by the dashboard. Field names match the output names in the run folder."""

    ranked_hotspots: DataFrame
    routes: DataFrame
    stops: DataFrame
    offenders: DataFrame
    hour_counts: DataFrame
    cleaning_stats: DataFrame
    feature_stats: DataFrame
    patrol_stats: DataFrame

    @classmethod
    def load(cls, run: RunFolder) -> Dashboard:
        """Load the outputs, raising ``MissingOutputError`` if any is missing or stale."""
        outputs = {field.name: run.load(field.name) for field in fields(cls)}
        require_finished(run)
        return cls(**outputs)

    def headlines(self) -> DataFrame:
        """Return a single row with the dashboard's headline metrics."""
        return with_scalars(
            self.cleaning_stats, self.feature_stats, self.patrol_stats
        ).selectExpr(
            "parking_violation_events",
            "greatest(closed_pct, action_taken_pct) AS closure_action_rate_pct",
            "validation_lag_median_hours",
            "chronic_offenders_5_plus",
            "daytime_share_pct",
            "overnight_share_pct",
            "evening_share_pct",
            "units",
            "top_k",
            "coverage_improvement_pct",
        )

    def panels(self) -> dict[str, DataFrame]:
        """Return a DataFrame per panel, keyed by panel name. Each is small enough to display."""
        return {
            "headlines": self.headlines(),
            "leaderboard": leaderboard(self.ranked_hotspots).orderBy("rank"),
            "score_map": build_score_layer(self.ranked_hotspots).orderBy("rank"),
            "routes": self.routes.orderBy("route_id"),
            "route_map": build_route_layer(self.stops).orderBy(
                "route_label", "stop_order"
            ),
            "hours": self.hour_counts.orderBy("hour"),
            "top_offenders": top_offenders(self.offenders),
        }


def load_ranking(run: RunFolder) -> DataFrame:
    """Load a run's ranked hotspots, raising ``MissingOutputError`` if they are missing or stale."""
    require_finished(run, "scoring")
    return run.load("ranked_hotspots")


def build_removal_scenarios(
    ranked: DataFrame, max_markers: int = MAX_SCORE_MARKERS
) -> DataFrame:
    """Build the leaderboard and map rows that remain after removing each selectable hotspot.

    The baseline scenario, which removes nothing, has a null ``removed_cluster_id``. Hotspots are
    not rescored, so ``rank`` skips the removed hotspot; ``place`` and score bands are recomputed.
    """
    selectable = ranked.where(f"rank <= {MAX_SELECTABLE_RANK}").selectExpr(
        "cluster_id AS removed_cluster_id",
        "impact_score AS removed_score",
        "rank AS gap",
    )
    scenarios = selectable.union(ranked.sparkSession.sql("SELECT NULL, 0D, NULL"))
    positions = assign(scenarios, place=f"explode(sequence(1, {max_markers}))")
    positions = assign(
        positions,
        rank="bigint(IF(place >= gap, place + 1, place))",
        on_leaderboard=f"place <= {LEADERBOARD_SIZE}",
    )
    remaining = lookup_join(
        positions,
        ranked.where(f"rank <= {max_markers + 1}"),
        ["rank"],
        rows=max_markers + 1,
    )
    return build_banded_layer(
        remaining,
        "impact_score",
        _SCENARIO_COLUMNS,
        max_markers,
        ["removed_cluster_id"],
    )


def build_what_if_panels(run: RunFolder, cluster_id: int) -> dict[str, DataFrame]:
    """Build the panels for removing one hotspot: its impact, and the resulting leaderboard and map."""
    ranked = load_ranking(run)
    selected = ranked.where(
        f"cluster_id = {cluster_id:d} AND rank <= {MAX_SELECTABLE_RANK}"
    )
    if selected.isEmpty():
        raise ValueError(
            f"Hotspot {cluster_id} is not among the top {MAX_SELECTABLE_RANK}."
        )
    remaining = build_removal_scenarios(ranked).where(
        f"removed_cluster_id = {cluster_id:d}"
    )
    return {
        "removed_burden": selected.select(
            "cluster_id", "rank", "impact_score", "point_count"
        ),
        "leaderboard": remaining.where("on_leaderboard")
        .select("place", *leaderboard(ranked).columns)
        .orderBy("place"),
        "score_map": remaining.select(*build_score_layer(ranked).columns).orderBy(
            "rank"
        ),
    }
