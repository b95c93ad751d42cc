"""Backtest how well each month's top hotspots cover the next month's violations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY
from kerbscope.functions.numbers import percent
from kerbscope.hotspots.clustering import DENSITY_ORDER
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.ordering import order_groups
from kerbscope.settings import DEFAULTS, Settings


def ranking_backtest(
    monthly_cells: DataFrame, monthly_ranked: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each month's events in the cells of the previous month's ``top_k`` hotspots.

    Both inputs come from a study grouped by ``month``. Hotspots are selected once by score and once
    by density. Unlike the coverage gain, this metric is out-of-sample, so it shows how many tickets
    are lost by favouring chokepoints. A month is included only if the previous month has
    hotspots.
    """
    cells = materialise(monthly_cells)
    ranked = materialise(monthly_ranked)
    density_ranked = order_groups(
        ranked, ["month"], DENSITY_ORDER, row_count(ranked)
    ).numbered("density_rank")
    top_k_flags = density_ranked.result().selectExpr(
        "month",
        "cluster_id",
        f"rank <= {settings.top_k} AS by_score",
        f"density_rank <= {settings.top_k} AS by_density",
    )
    cell_flags = lookup_join(
        cells, top_k_flags, ["month", "cluster_id"], rows=row_count(ranked)
    )
    cell_flags = _shift_to_next_month(
        cell_flags.select("month", *CELL_KEY, "by_score", "by_density")
    )

    monthly_totals = aggregate(
        lookup_join(cells, cell_flags, ["month", *CELL_KEY], "left", row_count(cells)),
        ["month"],
        violation_events="sum(violation_count)",
        caught_by_score="sum(IF(by_score, violation_count, 0))",
        caught_by_density="sum(IF(by_density, violation_count, 0))",
    )
    eligible_months = _shift_to_next_month(ranked.where("rank = 1").select("month"))
    return assign(
        lookup_join(
            monthly_totals, eligible_months, ["month"], "semi", row_count(ranked)
        ),
        score_share_pct=percent("caught_by_score", "violation_events"),
        density_share_pct=percent("caught_by_density", "violation_events"),
    )


def _shift_to_next_month(df: DataFrame) -> DataFrame:
    return assign(df, month="add_months(month, 1)")
