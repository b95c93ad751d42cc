"""Named queries on the raw CSV exports of a ``Dataset`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.plans import stages
from kerbscope.plans.runs import csv_source, run_stages
from kerbscope.sources.csv_exports import name_matches, read_archive, unpack_archive
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.run_folder import RunFolder


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed raw records from the export files, excluding overlong records."""
    run = RunFolder(spark)
    stages.load_exports(run, _restore_exports(run, data_dir))
    return run.load("records").drop("stored_name")


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 on the exports and return the parking events with source file and record number."""
    run = RunFolder(spark)
    source = csv_source(_restore_exports(run, data_dir))
    run_stages(run, Dataset(spark, data_dir).settings, source, ["cleaning"])
    return run.load("events").select(
        "file_name",
        "record_no",
        "violation",
        "id",
        "latitude",
        "longitude",
        "vehicle_number",
        "vehicle_type",
        "police_station",
        "junction_name",
        "created_datetime",
        "validation_timestamp",
    )


def export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each delivered file's name, header and missing coordinates without rejecting any."""
    archive = Dataset(spark, data_dir).export_files
    report = (
        read_archive(archive).report().drop("unclosed_quote_in_record", "stored_name")
    )
    name_matches_expr = f"{name_matches('file_name')} AS name_matches"
    return report.selectExpr("file_name", name_matches_expr, *report.columns[1:])


def _restore_exports(run: RunFolder, data_dir: str) -> str:
    folder = f"{run.path}/exports"
    archive = Dataset(run.spark, data_dir).export_files
    unpack_archive(archive.where(name_matches("file_name")), folder)
    return folder
