"""Detect misread and placeholder plates, which distort the offender list."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from kerbscope.functions.literals import double
from kerbscope.offenders.vehicles import is_chronic
from kerbscope.operators.components import connected_components
from kerbscope.operators.frames import aggregate, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.settings import DEFAULTS, Settings

# Sketch counters per potentially frequent plate. Keeps the error under a quarter of the threshold.
_COUNTERS_PER_PLATE = 12


def linked_plates(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Group plates that are transitively linked by corrections.

    Returns a row per plate in any correction, with its group's first plate, size and distinct
    ticket count.
    """
    corrections = records.where("vehicle_number != updated_vehicle_number").selectExpr(
        "vehicle_number AS src", "updated_vehicle_number AS dst"
    )
    plates = connected_components(corrections.distinct())
    plates = materialise(plates.selectExpr("node AS plate", "component AS group_plate"))
    num_plates = row_count(plates)

    tickets = records.selectExpr("vehicle_number AS plate", "id")
    tickets = lookup_join(tickets, plates, ["plate"], rows=num_plates).select(
        "group_plate", "id"
    )
    groups = aggregate(
        tickets.distinct().unionByName(plates, allowMissingColumns=True),
        ["group_plate"],
        group_size="count(plate)",
        group_records="count(id)",
        is_chronic_5_plus=is_chronic("count(id)", settings),
    )
    return lookup_join(plates, groups, ["group_plate"], rows=num_plates).select(
        "plate", *groups.columns
    )


def frequent_plates(records: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find plates on at least ``min_support`` of records with a plate, using a fixed-size sketch.

    There are no false negatives. Counts can be slightly overestimated, so a plate just below the
    threshold may also be returned.
    """
    max_plates = math.ceil(1 / min_support)
    sketch = aggregate(
        records.where("vehicle_number IS NOT NULL"),
        total_rows="count(*)",
        top=f"approx_top_k(vehicle_number, {2 * max_plates}, {_COUNTERS_PER_PLATE * max_plates})",
    )
    candidates = sketch.selectExpr(
        "inline(top) AS (vehicle_number, approx_rows)", "total_rows"
    )
    return candidates.where(f"approx_rows >= {double(min_support)} * total_rows")
