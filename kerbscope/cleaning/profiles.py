"""Data profiling for the input and output of the cleaning stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions.geo import in_box
from kerbscope.functions.labels import is_one_of, parse_label_list
from kerbscope.functions.literals import string_array
from kerbscope.functions.numbers import is_missing, percent, percent_where
from kerbscope.functions.times import parse_timestamp
from kerbscope.operators.frames import aggregate, assign, with_scalars
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.schema import (
    COORDINATE_COLUMNS,
    SOURCE_COLUMNS,
    column_comparison_exprs,
    with_source_columns,
)

_NULL_PCT_EXPRS = {
    f"{name}_null_pct": percent_where(is_missing(name)) for name in COORDINATE_COLUMNS
}


def build_column_report(records: DataFrame) -> DataFrame:
    """Return one row comparing actual and expected columns, without scanning the data."""
    comparison_exprs = column_comparison_exprs(string_array(records.columns))
    report = records.sparkSession.sql(
        f"SELECT {len(SOURCE_COLUMNS)} AS expected_column_count"
    )
    return assign(report, **comparison_exprs)


def combine_column_reports(file_reports: DataFrame) -> DataFrame:
    """Merge per-file column reports, listing the columns that are missing or extra in any file."""
    return aggregate(
        file_reports,
        expected_column_count=f"{len(SOURCE_COLUMNS)}",
        observed_column_count="max(observed_column_count)",
        columns_match_expected="every(columns_match_expected)",
        missing_columns="sort_array(array_distinct(flatten(collect_set(missing_columns))))",
        extra_columns="sort_array(array_distinct(flatten(collect_set(extra_columns))))",
    )


def build_schema_report(records: DataFrame) -> DataFrame:
    """Summarise row count, columns and missing coordinates in one row, without rejecting data."""
    counts = aggregate(
        with_source_columns(records), row_count="count(*)", **_NULL_PCT_EXPRS
    )
    return with_scalars(counts, build_column_report(records))


def profile_sum_exprs(settings: Settings = DEFAULTS) -> dict[str, str]:
    """Return the per-record expressions ``profile_dataset`` sums, for use in an existing scan."""
    labels_expr = parse_label_list("violation_type", settings.python_lists)
    parking_label_count = (
        f"size(filter({labels_expr}, label -> {is_one_of('label', settings.labels)}))"
    )
    return {
        "raw_records": "1",
        **{f"no_{name}": f"int({is_missing(name)})" for name in COORDINATE_COLUMNS},
        "outliers": f"IF({in_box(settings.box)}, 0, {parking_label_count})",
    }


def profile_dataset(
    records: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with exact counts before and after cleaning, and the event time range.

    ``outlier_events_dropped`` counts the parking labels of records that are outside the bounding
    box or have missing coordinates, before deduplication.
    """
    return build_profile_from_sums(
        assign(records, **profile_sum_exprs(settings)), events
    )


def build_profile_from_sums(partial_sums: DataFrame, events: DataFrame) -> DataFrame:
    """Build the ``profile_dataset`` result from partial sums of ``profile_sum_exprs``."""
    raw_stats = aggregate(
        partial_sums,
        raw_records="coalesce(sum(raw_records), 0)",
        **{
            f"{c}_null_pct": percent(f"sum(no_{c})", "sum(raw_records)")
            for c in COORDINATE_COLUMNS
        },
        outlier_events_dropped="coalesce(sum(outliers), 0)",
    )
    event_stats = aggregate(
        events,
        parking_violation_events="count(*)",
        parking_unique_records="count(DISTINCT id)",
        unique_locations_6dp="count(DISTINCT rint(latitude * 1e6), rint(longitude * 1e6))",
        start_datetime="min(created_datetime)",
        end_datetime="max(created_datetime)",
    )
    return with_scalars(event_stats, raw_stats).select(
        *raw_stats.columns[:-1], *event_stats.columns, raw_stats.columns[-1]
    )


def label_inventory(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each label in the raw records. Unlabelled records are counted under a null label."""
    # violation_type has low cardinality, so aggregate first and parse each distinct value once.
    value_counts = aggregate(records, ["violation_type"], rows="count(*)")
    exploded = assign(
        value_counts, label=f"explode_outer({parse_label_list('violation_type')})"
    )
    label_counts = aggregate(
        exploded, ["violation_type", "rows", "label"], mentions="sum(rows)"
    )
    totals = aggregate(
        label_counts, ["label"], mentions="sum(mentions)", record_rows="sum(rows)"
    )
    return assign(totals, is_parking=is_one_of("label", settings.labels))


def profile_device_quality(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-device failure counts for each quality check, and the percentage failing any."""
    missing_coords = " OR ".join(map(is_missing, COORDINATE_COLUMNS))
    failure_exprs = {
        "no_label": f"size({parse_label_list('violation_type')}) = 0",
        "no_position": missing_coords,
        "outside_box": f"NOT ({missing_coords} OR {in_box(settings.box)})",
        "no_time": f"{parse_timestamp('created_datetime')} IS NULL",
        "no_plate": "vehicle_number IS NULL",
    }
    return aggregate(
        assign(records, **failure_exprs),
        ["device_id"],
        record_rows="count(*)",
        **{f"{check}_rows": f"count_if({check})" for check in failure_exprs},
        faulty_pct=percent_where(" OR ".join(failure_exprs)),
    )
