"""Named queries on follow-up and validation, over a ``Dataset`` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.sources.dataset import Dataset
from kerbscope.validation import backlog, response


def response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of records closed, acted on and validated, and the validation lag."""
    return response.response_profile(Dataset(spark, data_dir).records)


def station_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follow-up rates and validation lag per station and month, with station and city totals."""
    return response.station_response_report(Dataset(spark, data_dir).records)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 validation lag per station."""
    return response.estimate_lag_quantiles(Dataset(spark, data_dir).records)


def validation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tickets awaiting validation per station and day."""
    return backlog.validation_backlog(Dataset(spark, data_dir).records)
