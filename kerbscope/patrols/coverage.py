"""Impact coverage of the top hotspots by score, compared with a top-by-density baseline.

Both selections are evaluated on impact score, which the first maximises by construction. The
comparison shows how much they differ; it is not evidence of effectiveness in the field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions.numbers import percent
from kerbscope.hotspots.clustering import DENSITY_ORDER
from kerbscope.operators.frames import (
    aggregate,
    materialise,
    row_count,
    top_rows,
    with_scalars,
)
from kerbscope.operators.ordering import order_groups
from kerbscope.settings import DEFAULTS, Settings


def coverage_gain(ranked: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with the impact covered by each ``top_k`` selection and the percent gain."""
    total_impact = "coalesce(sum(impact_score), 0D)"
    by_score = aggregate(
        ranked.where(f"rank <= {settings.top_k}"), optimized=total_impact
    )
    by_density = aggregate(
        top_rows(ranked, DENSITY_ORDER, settings.top_k),
        density=total_impact,
        differs=f"any(rank > {settings.top_k})",
    )
    gain = percent("optimized - density", "density")
    return with_scalars(by_score, by_density).selectExpr(
        f"{settings.top_k} AS top_k",
        f"{settings.units} AS units",
        "optimized AS optimized_coverage_score",
        "density AS density_coverage_score",
        f"IF(differs AND density != 0, {gain}, 0D) AS coverage_improvement_pct",
    )


def coverage_curve(ranked: DataFrame) -> DataFrame:
    """Compare coverage as in ``coverage_gain`` for every ``top_k`` from 1 to the hotspot count."""
    ranked = materialise(ranked)
    num_rows = row_count(ranked)
    numbered = (
        order_groups(ranked, (), DENSITY_ORDER, num_rows)
        .numbered("density_rank")
        .result()
    )
    # A hotspot enters each selection at its rank there, and their intersection at the larger rank.
    entries = numbered.selectExpr(
        "impact_score",
        "point_count",
        """stack(3, 'score', rank, 'density', density_rank, 'both', greatest(rank, density_rank))
           AS (choice, top_k)""",
    )
    increments = aggregate(
        entries,
        ["top_k"],
        by_score="sum(impact_score) FILTER (WHERE choice = 'score')",
        by_density="sum(impact_score) FILTER (WHERE choice = 'density')",
        shared="count_if(choice = 'both')",
        events="sum(point_count) FILTER (WHERE choice = 'score')",
    )
    curve = order_groups(increments, (), ["top_k"], num_rows).running_sums(
        optimized_coverage_score="by_score",
        density_coverage_score="by_density",
        shared_hotspots="shared",
        optimized_events="events",
    )
    return curve.result().selectExpr(
        "top_k",
        "optimized_coverage_score",
        "density_coverage_score",
        "try_divide(optimized_coverage_score, density_coverage_score) AS coverage_ratio",
        "shared_hotspots",
        "optimized_events",
    )
