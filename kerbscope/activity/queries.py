"""Named queries that join events to hotspots. Each reads from a ``Dataset`` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.activity import drill_down
from kerbscope.plans.study import Study
from kerbscope.sources.run_folder import RunFolder

_TAGGED_COLUMNS = (
    "source_order",
    "violation",
    "id",
    "event_date",
    "hour",
    "day_of_week",
    "is_daytime",
    "is_overnight",
    "is_evening",
    "grid_row",
    "grid_col",
    "cluster_id",
    "rank",
)


def tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return all events with their time fields, cell, hotspot and hotspot rank."""
    study = Study.of(spark, data_dir).keeping_events("source_order", "violation", "id")
    tagged_events = drill_down.with_hotspot_rank(study.tagged_events, study.ranked)
    run = RunFolder(spark)
    run.save(tagged_events=tagged_events.select(*_TAGGED_COLUMNS))
    return run.load("tagged_events")


def hotspot_exact_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact and cell-based distinct counts of records, vehicles and days per hotspot."""
    study = Study.of(
        spark, data_dir, ["unique_records", "unique_vehicles", "distinct_days"]
    )
    study = study.keeping_events("id", "vehicle_number", "violation")
    return drill_down.compute_exact_distinct_counts(study.tagged_events, study.hotspots)


def chronic_vehicles_by_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently ticketed chronic offenders at each hotspot."""
    study = Study.of(spark, data_dir, measures=()).keeping_events(
        "id", "vehicle_number"
    )
    return drill_down.build_chronic_watch_list(study.tagged_events)


def hotspot_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly event counts per hotspot, with the prior week and a four-week rolling mean."""
    study = Study.of(spark, data_dir, measures=()).keeping_events()
    return drill_down.compute_weekly_trend(study.tagged_events)
