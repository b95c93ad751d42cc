"""The hotspot leaderboard and what-if scenarios that remove selected hotspots without rescoring."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from kerbscope.operators.frames import aggregate, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.session import task_rows

# Analysts can select from this many top-ranked hotspots; out-of-range positions are ignored.
MAX_SELECTABLE_RANK = 50
LEADERBOARD_SIZE = 30


def leaderboard(ranked: DataFrame, places: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top-ranked hotspots with the metrics that explain their rank."""
    return ranked.where(f"rank <= {places}").select(
        "rank",
        "cluster_id",
        "impact_score",
        "point_count",
        "betweenness_centrality",
        "capacity_loss_proxy",
        "distinct_days",
        "no_junction_share",
    )


def get_remaining_hotspots(
    ranked: DataFrame, selections: DataFrame, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top remaining hotspots per scenario, with a new ``place`` and the original ``rank``."""
    max_rank = places + MAX_SELECTABLE_RANK
    remaining_ranks_expr = (
        f"slice(array_except(sequence(1L, {max_rank}), removed), 1, {places})"
    )
    scenarios = _repartition_scenarios(_collect_removed_ranks(selections), places)
    scenario_ranks = scenarios.selectExpr(
        "scenario_id", f"posexplode({remaining_ranks_expr}) AS (at, rank)"
    )
    remaining = lookup_join(
        scenario_ranks, ranked.where(f"rank <= {max_rank}"), ["rank"], rows=max_rank
    )
    return remaining.selectExpr("scenario_id", "at + 1 AS place", *ranked.columns)


def removed_burden(ranked: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the hotspot count, total impact score and event count removed by each scenario."""
    removed = _collect_removed_ranks(selections).selectExpr(
        "scenario_id", "explode_outer(removed) AS rank"
    )
    selectable = ranked.where(f"rank <= {MAX_SELECTABLE_RANK}")
    return aggregate(
        lookup_join(removed, selectable, ["rank"], "left", MAX_SELECTABLE_RANK),
        ["scenario_id"],
        removed_hotspots="count(cluster_id)",
        removed_score="coalesce(sum(impact_score), 0D)",
        removed_events="coalesce(sum(point_count), 0)",
    )


def _repartition_scenarios(scenarios: DataFrame, rows_per_scenario: int) -> DataFrame:
    """Repartition scenarios based on the number of rows they will explode into.

    Spark would otherwise size partitions from the much smaller pre-explode data.
    """
    scenarios = materialise(scenarios)
    scenarios_per_task = max(
        1, task_rows(scenarios.sparkSession) // max(1, rows_per_scenario)
    )
    return scenarios.repartition(
        max(1, math.ceil(row_count(scenarios) / scenarios_per_task)), "scenario_id"
    )


def _collect_removed_ranks(selections: DataFrame) -> DataFrame:
    """Collect each scenario's valid ranks into a set, whose size is bounded by ``MAX_SELECTABLE_RANK``."""
    valid_rank_expr = f"IF(list_position BETWEEN 1 AND {MAX_SELECTABLE_RANK}, bigint(list_position), NULL)"
    return aggregate(
        selections, ["scenario_id"], removed=f"collect_set({valid_rank_expr})"
    )
