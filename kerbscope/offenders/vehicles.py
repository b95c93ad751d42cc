"""Repeat offenders. Plates match exactly; placeholders like ``UNREADABLE`` count as vehicles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.cleaning.events import SOURCE_ORDER
from kerbscope.features.fields import CELL_KEY, with_cell_key
from kerbscope.functions.geo import route_km
from kerbscope.functions.times import hours_between
from kerbscope.operators.frames import aggregate, assign, first_per_key, over, top_rows
from kerbscope.operators.ordering import order_groups
from kerbscope.settings import DEFAULTS, Settings

# Validation outcomes that void a ticket.
_VOID_STATUSES = ("rejected", "duplicate")

# Enough salt buckets to spread a single plate roughly evenly across tasks.
_BUCKETS_PER_TASK = 8


def is_chronic(records: str, settings: Settings = DEFAULTS) -> str:
    """Build a SQL predicate for whether a record count meets the chronic offender threshold."""
    return f"{records} >= {settings.chronic_records}"


def deduplicate_vehicle_records(
    events: DataFrame, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Keep the first event per plate and ticket, so a ticket with multiple labels counts once."""
    return first_per_key(
        events.where("vehicle_number IS NOT NULL"), ["vehicle_number", "id"], order
    )


def repeat_offenders(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Return each plate's ticket count, first and last seen, first few types and chronic flag."""
    return format_vehicle_stats(
        aggregate_vehicle_stats(events, settings, order), settings
    )


def aggregate_vehicle_stats(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Compute per-plate aggregates that ``merged_tallies`` can merge with those of other tickets.

    A placeholder plate can heavily skew the table and, as vehicle types are free text, have any
    number of types. Tickets are therefore salted into buckets, and each bucket is deduplicated and
    reduced to its first few types in sort order within one task. Only then are a plate's buckets
    merged.
    """
    num_buckets = _BUCKETS_PER_TASK * int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_key = ["vehicle_number", "_share"]
    salted = assign(
        events.where("vehicle_number IS NOT NULL"),
        _share=f"pmod(hash(id), {num_buckets})",
    )
    records = first_per_key(salted.repartition(*salted_key), [*salted_key, "id"], order)
    is_listed = f"_type_no <= {settings.listed_vehicle_types}"
    partial_stats = aggregate(
        assign(
            records,
            _type_no=f"dense_rank() {over(salted_key, ['vehicle_type NULLS LAST'])}",
        ),
        salted_key,
        violation_records="count(id)",
        first_seen="min(created_datetime)",
        last_seen="max(created_datetime)",
        listed_types=f"collect_set(vehicle_type) FILTER (WHERE {is_listed})",
    )
    return merged_tallies(partial_stats, settings)


def merged_tallies(
    tallies: DataFrame, settings: Settings = DEFAULTS, /, **more: str
) -> DataFrame:
    """Merge partial aggregates of disjoint ticket sets per plate, adding the ``more`` aggregates.

    The first N sorted types of a union are among the first N of its parts, so lists stay bounded.
    """
    sorted_types = "sort_array(array_distinct(flatten(collect_list(listed_types))))"
    return aggregate(
        tallies,
        ["vehicle_number"],
        violation_records="sum(violation_records)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        listed_types=f"slice({sorted_types}, 1, {settings.listed_vehicle_types})",
        **more,
    )


def format_vehicle_stats(
    tallies: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format aggregates as vehicle table rows, with comma-separated types and the chronic flag."""
    return assign(
        tallies,
        vehicle_types="array_join(listed_types, ', ')",
        is_chronic_5_plus=is_chronic("violation_records", settings),
    ).drop("listed_types")


def top_offenders(offenders: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` vehicles with the most records, with their rank in ``place``."""
    order = ["-violation_records", "vehicle_number"]
    top = top_rows(offenders, order, count)
    return top.selectExpr(f"row_number() {over((), order)} AS place", "*")


def validated_offenders(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count tickets per plate, excluding void tickets and applying plate corrections.

    ``unreviewed_records`` is the plate's count as originally recorded, for comparison.
    """
    is_valid = f"coalesce(validation_status NOT IN {_VOID_STATUSES}, true)"
    final_plate = (
        f"IF({is_valid}, coalesce(updated_vehicle_number, vehicle_number), NULL)"
    )
    # Unpivot each event into one row for its final plate and one for its original plate.
    unpivoted = events.selectExpr(
        "id",
        "vehicle_number",
        f"stack(2, {final_plate}, true, vehicle_number, false) AS (plate, is_final)",
    )
    tickets = aggregate(
        unpivoted.where("plate IS NOT NULL"),
        ["plate", "id"],
        stands="any(is_final)",
        corrected="any(is_final AND NOT vehicle_number <=> plate)",
        written="any(NOT is_final)",
    )
    valid_count = "count(id) FILTER (WHERE stands)"
    plates = aggregate(
        tickets,
        ["plate"],
        violation_records=valid_count,
        corrected_records="count(id) FILTER (WHERE corrected)",
        is_chronic_5_plus=is_chronic(valid_count, settings),
        unreviewed_records="count(id) FILTER (WHERE written)",
        has_events="any(stands)",
    )
    return plates.where("has_events").drop("has_events")


def reoffence_gaps(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the time and distance between each vehicle's consecutive dated tickets."""
    lag_cols = ["source_order", "created_datetime", "latitude", "longitude", *CELL_KEY]
    dated = with_cell_key(deduplicate_vehicle_records(events), settings).where(
        "created_datetime IS NOT NULL"
    )
    history = (
        order_groups(
            dated.select("vehicle_number", *lag_cols),
            ["vehicle_number"],
            ["created_datetime", "source_order"],
        )
        .numbered("offence_no")
        .previous("before", lag_cols)
        .result()
    )
    gaps = assign(
        history.where("offence_no > 1"),
        previous_source_order="before.source_order",
        gap_hours=hours_between("before.created_datetime", "created_datetime"),
        distance_km=route_km(
            "before.latitude", "before.longitude", "latitude", "longitude"
        ),
        same_cell="before.grid_row = grid_row AND before.grid_col = grid_col",
    )
    return gaps.select(
        "source_order", "vehicle_number", "offence_no", *gaps.columns[-4:]
    )
