"""Clean raw records into events: one row per ticket and parking label within the city bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbscope.functions.geo import in_box
from kerbscope.functions.labels import is_one_of, is_python_list, parse_label_list
from kerbscope.functions.literals import string_array
from kerbscope.functions.numbers import is_missing
from kerbscope.functions.times import parse_layouts, parse_timestamp
from kerbscope.operators.frames import assign, first_per_key
from kerbscope.operators.joins import (
    DuplicateSplit,
    deduplicate_by_projection,
    split_duplicate_candidates,
    deduplicate_wide_rows,
)
from kerbscope.settings import DEFAULTS, Settings

EVENT_KEY = ("id", "violation")
SOURCE_ORDER = ("source_order",)

_TIMESTAMP_COLUMNS = ("created_datetime", "validation_timestamp")


def clean_events(
    records: DataFrame | DuplicateSplit,
    settings: Settings = DEFAULTS,
    order: Sequence[str] = SOURCE_ORDER,
    in_place: bool = False,
) -> DataFrame:
    """Return deduplicated events with all input columns, ``violation`` and parsed timestamps.

    Keeps the first row by ``order`` for each id and label, treating null ids as equal. Filtering
    runs before deduplication, so a row outside the bounding box never displaces a later one inside.

    ``in_place`` returns the same rows while shuffling only duplicate candidates, at the cost of
    three input scans. It also accepts a ``DuplicateSplit`` on id, and scans each of its parts once.
    """
    if in_place:
        candidates = split_duplicate_candidates(records, ["id"]).transform(
            lambda df: extract_candidate_events(df, settings, distinct=True)
        )
        deduplicated = deduplicate_wide_rows(candidates, EVENT_KEY, order)
    else:
        deduplicated = first_per_key(
            extract_candidate_events(records, settings), EVENT_KEY, order
        )
    return with_parsed_timestamps(deduplicated, settings)


def event_dedup_columns(
    settings: Settings = DEFAULTS, order: Sequence[str] = SOURCE_ORDER
) -> dict[str, str]:
    """Return the column expressions needed to deduplicate events, for use in an existing scan."""
    labels_expr = (
        f"array_distinct({parse_label_list('violation_type', settings.python_lists)})"
    )
    passthrough_cols = {name: name for name in ("id", *order)}
    return {
        **passthrough_cols,
        "_labels": f"IF({in_box(settings.box)}, {labels_expr}, NULL)",
    }


def clean_events_from_projection(
    records: DataFrame,
    projection: DataFrame,
    settings: Settings = DEFAULTS,
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Like ``clean_events``, but find duplicates by shuffling the ``event_dedup_columns`` only."""

    def explode_parking_labels(df: DataFrame) -> DataFrame:
        exploded = assign(df, violation="explode_outer(_labels)").drop("_labels")
        return exploded.where(is_one_of("violation", settings.labels))

    candidates = explode_parking_labels(
        assign(records, _labels=event_dedup_columns(settings, order)["_labels"])
    )
    deduplicated = deduplicate_by_projection(
        candidates, explode_parking_labels(projection), EVENT_KEY, order
    )
    return with_parsed_timestamps(deduplicated, settings)


def extract_candidate_events(
    records: DataFrame, settings: Settings = DEFAULTS, distinct: bool = False
) -> DataFrame:
    """Explode in-bounds records by parking label, keeping duplicates. Supports streaming input."""
    exploded = explode_labels(records.where(in_box(settings.box)), settings, distinct)
    return exploded.where(is_one_of("violation", settings.labels))


def explode_labels(
    records: DataFrame, settings: Settings = DEFAULTS, distinct: bool = False
) -> DataFrame:
    """Explode each record's labels into ``violation``, which is null for unlabelled records.

    If ``distinct`` is set, duplicate labels within a record produce a single row.
    """
    labels_expr = parse_label_list("violation_type", settings.python_lists)
    # Parse in a separate projection to use codegen; inside the explode it would be interpreted.
    parsed = assign(
        records, violation=f"array_distinct({labels_expr})" if distinct else labels_expr
    )
    return assign(parsed, violation="explode_outer(violation)")


def parse_time_column(column: str, settings: Settings = DEFAULTS) -> str:
    """Return SQL that parses an ISO-style timestamp column, falling back to ``time_layouts``."""
    if not settings.time_layouts:
        return parse_timestamp(column)
    return f"coalesce({parse_timestamp(column)}, {parse_layouts(column, settings.time_layouts)})"


def with_parsed_timestamps(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the creation and validation times as timestamps. Unparseable values become null."""
    timestamp_cols = [name for name in _TIMESTAMP_COLUMNS if name in records.columns]
    return assign(
        records, **{name: parse_time_column(name, settings) for name in timestamp_cols}
    )


def with_recovery_flags(records: DataFrame, settings: Settings) -> DataFrame:
    """Flag raw records that need fallback parsing with ``label_recovered`` and ``time_recovered``.

    Returns the input unchanged if no fallback parsing is enabled in the settings.
    """
    if not (settings.python_lists or settings.time_layouts):
        return records
    time_recovered_exprs = (
        f"{parse_timestamp(name)} IS NULL AND {parse_time_column(name, settings)} IS NOT NULL"
        for name in _TIMESTAMP_COLUMNS
    )
    label_recovered_expr = (
        is_python_list("violation_type") if settings.python_lists else "false"
    )
    return assign(
        records,
        label_recovered=label_recovered_expr,
        time_recovered=" OR ".join(time_recovered_exprs),
    )


def get_rejected_records(
    records: DataFrame,
    settings: Settings = DEFAULTS,
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Return the records that produce no events, with the first matching rejection ``reason``."""
    accepted_keys = clean_events(records, settings, order).select(*order)
    rejected = records.join(accepted_keys, list(order), "anti")
    reason_expr = f"""CASE
        WHEN size(_labels) = 0 THEN 'no_label'
        WHEN NOT arrays_overlap(_labels, {string_array(settings.labels)}) THEN 'no_parking_label'
        WHEN {is_missing("latitude")} OR {is_missing("longitude")} THEN 'no_position'
        WHEN NOT {in_box(settings.box)} THEN 'outside_box'
        ELSE 'repeat' END"""
    parsed = assign(
        rejected, _labels=parse_label_list("violation_type", settings.python_lists)
    )
    return assign(parsed, reason=reason_expr).drop("_labels")
