"""Named queries for the cleaning stage. Each reads from a ``Dataset`` directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbscope.cleaning import events, profiles
from kerbscope.plans.runs import run_dataset
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.run_folder import RunFolder

# Timestamp formats used by legacy export tools.
LEGACY_TIME_LAYOUTS = (
    "YYYY-MM-DD hh:mmZ",
    "YYYY-MM-DDThh:mmZ",
    "DD/MM/YYYY hh:mm:ss",
    "DD/MM/YYYY hh:mm",
)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 and return one saved event per ticket and parking label within the city."""
    return run_dataset(Dataset(spark, data_dir), ["cleaning"]).load("events")


def clean_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 with Python-style label lists and legacy timestamps, flagging recovered rows."""
    dataset = Dataset(spark, data_dir)
    legacy_settings = replace(
        dataset.settings, python_lists=True, time_layouts=LEGACY_TIME_LAYOUTS
    )
    cleaned = run_dataset(dataset, ["cleaning"], legacy_settings).load("events")
    return cleaned.select(
        "source_order",
        "violation",
        "id",
        "latitude",
        "longitude",
        "vehicle_number",
        "created_datetime",
        "validation_timestamp",
        "label_recovered",
        "time_recovered",
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loaded columns with the expected schema and report missing coordinates."""
    return profiles.build_schema_report(
        Dataset(spark, data_dir).records_as_stored.drop("source_order")
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after cleaning, and the event time range."""
    dataset = Dataset(spark, data_dir)
    cleaned = events.clean_events(dataset.records, dataset.settings)
    return profiles.profile_dataset(dataset.records, cleaned, dataset.settings)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full records that produce no events and return their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    run = RunFolder(spark)
    run.save(quarantine=events.get_rejected_records(dataset.records, dataset.settings))
    return run.load("quarantine").select(
        "source_order", "id", "violation_type", "reason"
    )


def label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offence label with its frequency and whether it is a parking label."""
    dataset = Dataset(spark, data_dir)
    return profiles.label_inventory(dataset.records, dataset.settings)


def device_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid labels, coordinates, times and plates per device to identify faulty devices."""
    return profiles.profile_device_quality(Dataset(spark, data_dir).records)
