"""Named queries for spatial and temporal event features over a ``Dataset`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.features import positions, time_counts
from kerbscope.functions.times import DAY_PARTS
from kerbscope.offenders.vehicles import repeat_offenders
from kerbscope.plans import stages
from kerbscope.plans.study import Study
from kerbscope.sources.run_folder import RunFolder


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 and return the saved grid cells with counts, dominant violation and peak hour."""
    study = Study.of(spark, data_dir)
    run = RunFolder(spark)
    run.save(events=study.events.select("source_order", *stages.FEATURE_INPUTS))
    stages.build_features(run, study.settings)
    return run.load("cells")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell, vehicle and chronic offender counts, and the share of events per day part."""
    study = Study.of(spark, data_dir, [f"{part}_count" for part in DAY_PARTS])
    study = study.keeping_events("source_order", "id", "vehicle_number", "vehicle_type")
    return time_counts.summarize_features(
        study.cells, repeat_offenders(study.events, study.settings)
    )


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour of day, save them as CSV with a header and return the saved output."""
    run = RunFolder(spark)
    run.save(hour_counts=time_counts.hour_histogram(Study.of(spark, data_dir).events))
    return run.load("hour_counts")


def weekday_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day of week, save them as CSV with a header and return the saved output."""
    run = RunFolder(spark)
    run.save(
        weekday_counts=time_counts.weekday_histogram(Study.of(spark, data_dir).events)
    )
    return run.load("weekday_counts")


def local_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per station and hour of week in the city's local time zone."""
    return time_counts.count_by_hour_of_week(Study.of(spark, data_dir).events)


def heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat map tiles at six zoom levels, from single cells to whole districts."""
    return positions.build_heatmap_pyramid(Study.of(spark, data_dir).events)


def point_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearest-neighbour distances for each distinct ticket location."""
    return positions.compute_point_spacing(Study.of(spark, data_dir).events)
