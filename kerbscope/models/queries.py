"""Named queries that fit models on a ``Dataset`` folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbscope.models import (
    forecast,
    groupings,
    predictions,
    unseen_daytime,
    watched_daytime,
)
from kerbscope.plans.study import Study
from kerbscope.sources.dataset import Dataset

PREDICTION_CUTOFF = date(2025, 7, 1)
FORECAST_START = date(2025, 7, 18)


def patrol_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster violation locations into twelve compact patrol zones."""
    return groupings.patrol_zones(Study.of(spark, data_dir, measures=()).cells)


def hotspot_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotspots by hourly activity into three profiles, one per patrol shift."""
    return groupings.time_profiles(
        Study.of(spark, data_dir, measures=()).keeping_events().tagged_events
    )


def predict_ticket_rejection(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict rejection probability for tickets from the cut-off on, to prioritise the queue."""
    return predictions.predict_rejection(Dataset(spark, data_dir).records, cutoff)


def predict_reoffence(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict each known vehicle's probability of another ticket in the month from the cut-off."""
    return predictions.predict_reoffence(Study.of(spark, data_dir).events, cutoff)


def forecast_cell_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast two weeks of daily events per grid cell, with last week's and the actual counts."""
    return forecast.forecast_cell_demand(Study.of(spark, data_dir).events, start)


def estimate_unseen_daytime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrecorded daytime violations per hotspot from patrol duty logs."""
    study = Study.of(spark, data_dir, measures=()).keeping_events()
    return watched_daytime.estimate_unobserved_daytime_events(
        study.tagged_events,
        study.clustered_cells,
        Dataset(spark, data_dir).device_duties,
    )


def unseen_daytime_from_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrecorded daytime violations without duty logs, inferring effort from tickets."""
    study = Study.of(spark, data_dir, measures=()).keeping_events("device_id")
    return unseen_daytime.estimate_unseen_daytime(study.tagged_events)
