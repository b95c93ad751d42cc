"""Impact score: a weighted sum of density, road capacity loss, network centrality and recurrence.

Each factor is min-max normalised to 0..1 across the hotspots before weighting, so a small hotspot
on a chokepoint can outrank a busier one on a side street.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from kerbscope.functions.literals import double, text
from kerbscope.network.centrality import with_centrality
from kerbscope.operators.frames import (
    aggregate,
    assign,
    materialise,
    row_count,
    with_scalars,
)
from kerbscope.operators.ordering import order_groups
from kerbscope.operators.statistics import min_max_normalise, with_median
from kerbscope.settings import DEFAULTS, Settings, Weights

# Maps each normalised factor to its source column.
FACTORS = {
    "density_norm": "point_count",
    "capacity_loss_norm": "capacity_loss_proxy",
    "centrality_norm": "betweenness_centrality",
    "recurrence_norm": "distinct_days",
}

# Scores are rounded to this many decimals for ranking, so floating-point error cannot break a tie.
_RANK_DECIMALS = 9


def score_hotspots(
    hotspots: DataFrame,
    edges: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add centrality, capacity loss, the four normalised factors, ``impact_score`` and ``rank``."""
    hotspots = materialise(hotspots)
    num_rows = row_count(hotspots)
    raw_factors = with_capacity_loss(
        with_centrality(hotspots, edges, by), settings, by, num_rows
    )
    normalised = min_max_normalise(raw_factors, FACTORS, by, num_rows)
    scored = assign(normalised, impact_score=weighted_score(settings.weights))
    return with_rank(scored, "impact_score", by, num_rows)


def with_capacity_loss(
    hotspots: DataFrame, settings: Settings, by: Sequence[str], num_rows: int
) -> DataFrame:
    """Add ``capacity_loss_proxy``: road widths blocked per active day, weighted up mid-block.

    Road widths are unknown, so hotspots at or above the median ``point_count`` are assumed to have
    two lanes and the rest one.
    """
    lanes = "IF(point_count >= _median, 2, 1)"
    blocked_width_m = f"{double(settings.vehicle_width_m)} * (point_count / greatest(distinct_days, 1))"
    road_width_m = f"{double(settings.lane_width_m)} * {lanes}"
    loss_expr = (
        f"{blocked_width_m} / ({road_width_m}) * (1 + coalesce(no_junction_share, 0))"
    )
    hotspots_with_median = with_median(hotspots, by, "point_count", "_median", num_rows)
    return assign(hotspots_with_median, capacity_loss_proxy=loss_expr).drop("_median")


def weighted_score(weights: Weights) -> str:
    """Return a SQL expression for the weighted sum of the normalised factors."""
    return " + ".join(
        f"{name}_norm * {double(weight)}" for name, weight in asdict(weights).items()
    )


def with_rank(
    hotspots: DataFrame, score_col: str, by: Sequence[str], num_rows: int
) -> DataFrame:
    """Add a 1-based ``rank`` by descending score. Ties go to the higher count, then lower ID."""
    sort_keys = [f"-round({score_col}, {_RANK_DECIMALS})", "-point_count", "cluster_id"]
    return order_groups(hotspots, by, sort_keys, num_rows).numbered("rank").result()


def scoring_summary(
    ranked: DataFrame, edges: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the graph size, plus ``weights`` and ``top_hotspot`` as structs."""
    weight_exprs = (
        f"{double(weight)} AS {name}"
        for name, weight in asdict(settings.weights).items()
    )
    return aggregate(
        ranked,
        ranked_hotspots="count(*)",
        graph_nodes="count(*)",
        graph_edges=f"{row_count(edges)}L",
        graph_mode="'nearest_hotspots'",
        weights=f"struct({', '.join(weight_exprs)})",
        top_hotspot=f"min_by(struct({', '.join(ranked.columns)}), rank)",
    )


def alternative_weightings(weights: Weights) -> dict[str, Weights]:
    """Return one weighting per factor with that factor zeroed, plus a density-only baseline."""
    ablations = {
        f"no_{factor}": replace(weights, **{factor: 0.0}) for factor in asdict(weights)
    }
    return {**ablations, "density_only": Weights(1.0, 0.0, 0.0, 0.0)}


def weight_sensitivity(
    ranked: DataFrame, weightings: Mapping[str, Weights]
) -> DataFrame:
    """Compute each hotspot's score, rank and drop from its default rank under each weighting."""
    ranked = materialise(ranked)
    stack_args = ", ".join(
        f"{text(name)}, {weighted_score(weights)}"
        for name, weights in weightings.items()
    )
    rescored = ranked.selectExpr(
        "cluster_id",
        "point_count",
        "rank AS default_rank",
        f"stack({len(weightings)}, {stack_args}) AS (weighting, score)",
    )
    reranked = with_rank(
        rescored, "score", ["weighting"], row_count(ranked) * len(weightings)
    )
    return reranked.selectExpr(
        "weighting",
        "cluster_id",
        "score",
        "rank",
        "default_rank",
        "rank - default_rank AS places_lost",
    )


def daytime_blind_spots(ranked: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the hotspots whose daytime share is below the citywide share, prioritised by rank."""
    ranked = materialise(ranked)
    city_share = aggregate(
        cells, city_share="try_divide(sum(daytime_count), sum(violation_count))"
    )
    blind_spots = with_scalars(ranked, city_share).where(
        "daytime_count / point_count < city_share"
    )
    prioritised = order_groups(blind_spots, (), ["rank"], row_count(ranked)).numbered(
        "priority"
    )
    return prioritised.result().selectExpr(
        "cluster_id",
        "priority",
        "rank",
        "impact_score",
        "point_count",
        "daytime_count",
        "daytime_count / point_count * 100 AS daytime_share_pct",
        "city_share * 100 AS city_daytime_share_pct",
        "point_count * city_share - daytime_count AS daytime_shortfall",
    )
