"""Merge deliveries into the events table and the table of latest record versions.

Both tables track lineage with ``delivery_no`` (null for the initial load) and ``row_order`` within
the delivery. Merges compare a delivery with the table's contents, so they are idempotent and safe
to retry after a failure. They query the table's ``KeyIndex`` instead of scanning existing rows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from kerbscope.cleaning.events import EVENT_KEY, clean_events
from kerbscope.functions.times import parse_timestamp
from kerbscope.operators.frames import assign, first_per_key, materialise, row_count
from kerbscope.operators.joins import DuplicateSplit, lookup_join, deduplicate_wide_rows
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.key_index import KeyIndex
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.schema import SOURCE_COLUMNS

DELIVERY_ORDER = ("delivery_no", "row_order")


def as_initial_delivery(records: DataFrame) -> DataFrame:
    """Convert the initial load to a delivery that sorts before all others."""
    return records.selectExpr(
        "int(NULL) AS delivery_no", "source_order AS row_order", *SOURCE_COLUMNS
    )


def as_delivery(updates: DataFrame) -> DataFrame:
    """Convert update rows to the delivery schema expected by the merge functions."""
    return updates.selectExpr(
        "delivery_no", "update_order AS row_order", *SOURCE_COLUMNS
    )


def iter_deliveries(updates: DataFrame) -> Iterator[DataFrame]:
    """Yield each delivery in ``updates``, oldest first."""
    for (delivery_no,) in sorted(updates.select("delivery_no").distinct().collect()):
        yield as_delivery(updates.where(f"delivery_no = {delivery_no}"))


def build_event_index(events: LayeredTable) -> KeyIndex:
    """Build an index of the violation labels and vehicle numbers stored for each ticket."""
    return KeyIndex(events, [*EVENT_KEY, "vehicle_number"])


def append_new_events(
    events: LayeredTable,
    delivery: DataFrame,
    settings: Settings = DEFAULTS,
    index: KeyIndex | None = None,
) -> None:
    """Clean a delivery and append events not yet in the table. Existing events are never updated.

    To reuse one ``index`` across deliveries, pass ``build_event_index(...).for_backlog(...)``.
    """
    cleaned = clean_events(delivery, settings, DELIVERY_ORDER)
    index = index or build_event_index(events)
    if events.last_layer() is not None:
        cleaned = index.unseen(cleaned, EVENT_KEY)
    events.write(cleaned)
    index.update()


def open_version_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open the table that stores the latest version of each record."""
    return LayeredTable(spark, path, ["id"])


def upsert_versions(
    versions: LayeredTable, delivery: DataFrame | DuplicateSplit
) -> None:
    """Insert new ids, and replace the entire record if the delivery has a strictly newer version.

    A version with a null or unparseable ``modified_datetime`` is treated as the oldest. The initial
    load may be passed as a ``DuplicateSplit`` on id.
    """
    modified_expr = parse_timestamp("modified_datetime")
    parsed = delivery.transform(
        lambda df: assign(df.where("id IS NOT NULL"), modified_datetime=modified_expr)
    )
    latest_first = ["modified_datetime DESC NULLS LAST", *DELIVERY_ORDER]
    index = KeyIndex(versions, ["id", "modified_datetime"])
    if versions.last_layer() is None:
        latest = deduplicate_wide_rows(parsed, ["id"], latest_first)
    else:
        latest = materialise(first_per_key(parsed, ["id"], latest_first))
        existing = index.lookup(latest).selectExpr(
            "id", "struct(modified_datetime) AS held"
        )
        joined = lookup_join(latest, existing, ["id"], "left", row_count(latest))
        # Struct comparison treats a null field as the smallest value.
        is_newer = "held IS NULL OR struct(modified_datetime) > held"
        latest = joined.where(is_newer).select(*latest.columns)
    versions.write(latest)
    index.update()
