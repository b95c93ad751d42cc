"""Follow-up rates and validation lags over raw records, including duplicates and other offences."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.cleaning.events import parse_time_column
from kerbscope.functions.literals import text
from kerbscope.functions.numbers import percent
from kerbscope.functions.times import hours_between, month_of
from kerbscope.operators.frames import aggregate, assign, materialise, with_scalars
from kerbscope.operators.joins import join_by_group
from kerbscope.operators.statistics import (
    aggregate_grouping_sets,
    exact_medians,
    median_from_counts,
)
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.schema import NO_JUNCTION

# The grouping sets of the station report, from finest to coarsest.
STATION_LEVELS = {
    "station_month": ("police_station", "month"),
    "station": ("police_station",),
    "city": (),
}

# A non-null timestamp counts as present even if it cannot be parsed.
_FOLLOW_UP_CONDITIONS = {
    "closed": "closed_datetime IS NOT NULL",
    "action_taken": "action_taken_timestamp IS NOT NULL",
    "validated": "validation_timestamp IS NOT NULL",
    "no_junction": f"junction_name <=> {text(NO_JUNCTION)}",
}
_COUNT_EXPRS = {
    "rows": "count(*)",
    **{name: f"count_if({name})" for name in _FOLLOW_UP_CONDITIONS},
    "lags": "count(lag_hours)",
    "lag_total": "sum(lag_hours)",
}
_METRIC_EXPRS = {
    "record_rows": "coalesce(sum(rows), 0)",
    **{
        f"{name}_pct": percent(f"sum({name})", "sum(rows)")
        for name in _FOLLOW_UP_CONDITIONS
    },
    "lag_count": "coalesce(sum(lags), 0)",
    "validation_lag_mean_hours": "try_divide(sum(lag_total), sum(lags))",
}
_RATE_COLUMNS = ("closed_pct", "action_taken_pct", "validated_pct")
_MEDIAN_LAG_COLUMN = "validation_lag_median_hours"
_LAG_COLUMNS = ("lag_count", _MEDIAN_LAG_COLUMN, "validation_lag_mean_hours")

# Accuracy for approx_percentile; the maximum relative rank error is its inverse.
_QUANTILE_ACCURACY = 2000


def extract_follow_ups(
    records: DataFrame, settings: Settings = DEFAULTS, /, **extra_exprs: str
) -> DataFrame:
    """Select each record's station, month, follow-up flags and hours from creation to validation."""
    with_created = assign(
        records, created=parse_time_column("created_datetime", settings)
    )
    return with_created.selectExpr(
        "police_station",
        f"{month_of('created', settings.time_zone)} AS month",
        *(
            f"{expr} AS {name}"
            for name, expr in {**_FOLLOW_UP_CONDITIONS, **extra_exprs}.items()
        ),
        f"{hours_between('created', parse_time_column('validation_timestamp', settings))} AS lag_hours",
    )


def aggregate_records_by_lag(
    records: DataFrame, settings: Settings = DEFAULTS, /, **sum_exprs: str
) -> DataFrame:
    """Compute follow-up counts and the sums of any ``sum_exprs`` per distinct lag, in one scan."""
    return aggregate_follow_ups_by_lag(
        extract_follow_ups(records, settings, **sum_exprs), *sum_exprs
    )


def aggregate_follow_ups_by_lag(follow_ups: DataFrame, *sum_cols: str) -> DataFrame:
    """Aggregate the output of ``extract_follow_ups`` by lag, also summing ``sum_cols``."""
    sum_exprs = {name: f"sum({name})" for name in sum_cols}
    return materialise(
        aggregate(follow_ups, ["lag_hours"], **_COUNT_EXPRS, **sum_exprs)
    )


def compute_response_metrics(counts_by_lag: DataFrame) -> DataFrame:
    """Compute the ``response_profile`` metrics from the output of ``aggregate_records_by_lag``."""
    median = median_from_counts(counts_by_lag, "lag_hours", "lags", _MEDIAN_LAG_COLUMN)
    profile = with_scalars(aggregate(counts_by_lag, **_METRIC_EXPRS), median)
    return profile.select(*_RATE_COLUMNS, "no_junction_pct", *_LAG_COLUMNS)


def response_profile(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row of follow-up rates with the exact median and mean lag, including negative lags."""
    return compute_response_metrics(aggregate_records_by_lag(records, settings))


def station_response_report(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the ``response_profile`` metrics at each of ``STATION_LEVELS``, with exact medians."""
    keys = ["level", "police_station", "month"]
    follow_ups = materialise(extract_follow_ups(records, settings))
    metrics = aggregate_grouping_sets(
        aggregate(follow_ups, keys[1:], **_COUNT_EXPRS), STATION_LEVELS, **_METRIC_EXPRS
    )
    stack_args = ", ".join(
        ", ".join(
            [text(level), *(key if key in level_keys else "NULL" for key in keys[1:])]
        )
        for level, level_keys in STATION_LEVELS.items()
    )
    lags = follow_ups.where("lag_hours IS NOT NULL").selectExpr(
        f"stack({len(STATION_LEVELS)}, {stack_args}) AS ({', '.join(keys)})",
        "lag_hours",
    )
    report = join_by_group(
        metrics, exact_medians(lags, keys, "lag_hours", _MEDIAN_LAG_COLUMN), keys
    )
    return report.select(*keys, "record_rows", *_RATE_COLUMNS, *_LAG_COLUMNS)


def estimate_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile lag per station in one scan."""
    quantiles = aggregate(
        extract_follow_ups(records),
        ["police_station"],
        lag_count="count(lag_hours)",
        hours=f"approx_percentile(lag_hours, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return quantiles.where("lag_count > 0").selectExpr(
        "police_station",
        "lag_count",
        "hours[0] AS p50_hours",
        "hours[1] AS p90_hours",
        "hours[2] AS p99_hours",
    )
