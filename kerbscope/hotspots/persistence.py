"""Month-over-month hotspot tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY
from kerbscope.hotspots.clustering import drop_noise
from kerbscope.operators.components import connected_components
from kerbscope.operators.frames import (
    aggregate,
    assign,
    first_per_key,
    materialise,
    over,
    row_count,
)
from kerbscope.operators.joins import lookup_join

# Packed 64-bit id: months since year 0 in the high 32 bits, cluster id in the low 32 bits.
_MONTHLY_HOTSPOT_ID = "shiftleft(12L * year(month) + month(month), 32) + cluster_id"


def _month_number(hotspot_col: str) -> str:
    return f"shiftright({hotspot_col}, 32)"


def compute_hotspot_persistence(monthly_cells: DataFrame) -> DataFrame:
    """Link each hotspot to the previous month's hotspot with the most overlapping cells.

    ``monthly_cells`` holds cells clustered separately per ``month``. ``months_running`` is the
    number of consecutive months in the chain of linked hotspots ending at this one.
    """
    cells = assign(drop_noise(monthly_cells), hotspot=_MONTHLY_HOTSPOT_ID)
    previous_hotspot = f"lag(hotspot) {over(CELL_KEY, ['month'])}"
    is_previous_month = f"{_month_number('earlier')} = {_month_number('hotspot')} - 1"
    cells = assign(
        assign(cells, earlier=previous_hotspot),
        earlier=f"IF({is_previous_month}, earlier, NULL)",
    )

    overlaps = materialise(
        aggregate(
            cells,
            ["month", "cluster_id", "hotspot", "earlier"],
            shared_cells="count(earlier)",
            events="sum(violation_count)",
        )
    )
    num_rows = row_count(overlaps)
    sizes = aggregate(overlaps, ["hotspot"], point_count="sum(events)")
    links = materialise(
        first_per_key(overlaps, ["hotspot"], ["shared_cells DESC", "earlier"])
    )

    # The links form a forest, and the minimum id in each tree is its earliest hotspot.
    edges = links.selectExpr("hotspot AS src", "coalesce(earlier, hotspot) AS dst")
    origins = connected_components(edges, rows=num_rows).selectExpr(
        "node AS hotspot", "component AS origin"
    )
    previous_sizes = sizes.selectExpr(
        "hotspot AS earlier", "point_count AS previous_point_count"
    )
    for join_key, lookup in (
        ("hotspot", sizes),
        ("hotspot", origins),
        ("earlier", previous_sizes),
    ):
        links = lookup_join(links, lookup, [join_key], "left", num_rows)
    return links.selectExpr(
        "month",
        "cluster_id",
        "point_count",
        f"earlier - shiftleft({_month_number('earlier')}, 32) AS previous_cluster_id",
        "previous_point_count",
        "shared_cells",
        f"int({_month_number('hotspot')} - {_month_number('origin')} + 1) AS months_running",
    )
