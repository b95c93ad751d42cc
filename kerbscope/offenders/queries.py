"""Named queries on vehicles, over a ``Dataset`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.offenders import plates, sketches, vehicles
from kerbscope.plans.study import Study
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.run_folder import RunFolder


def vehicle_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets counted for each vehicle, deduplicated across violation labels."""
    return vehicles.deduplicate_vehicle_records(
        Study.of(spark, data_dir).events
    ).select(
        "vehicle_number",
        "id",
        "source_order",
        "created_datetime",
        "vehicle_type",
        "latitude",
        "longitude",
        "police_station",
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's record count, first and last seen times, types and chronic flag."""
    return vehicles.repeat_offenders(Study.of(spark, data_dir).events)


def top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 vehicles with the most parking records."""
    return vehicles.top_offenders(repeat_offenders(spark, data_dir))


def validated_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount repeat offenders using corrected plates and excluding void tickets."""
    return vehicles.validated_offenders(Study.of(spark, data_dir).events)


def reoffence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and distance between each vehicle's consecutive tickets."""
    return vehicles.reoffence_gaps(Study.of(spark, data_dir).events)


def linked_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of plates linked by corrections, which can hide a chronic offender."""
    return plates.linked_plates(Dataset(spark, data_dir).records)


def approx_frequent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plates on at least 0.1% of records, which are mostly placeholders."""
    return plates.frequent_plates(Dataset(spark, data_dir).records)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and records per station and month from saved sketches."""
    run_folder = RunFolder(spark)
    run_folder.save(
        monthly_sketches=sketches.monthly_sketches(Study.of(spark, data_dir).events)
    )
    return sketches.estimate_distinct_counts(run_folder.load("monthly_sketches"))
