"""Named queries that run all stages over a ``Dataset`` folder."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbscope.operators.frames import aggregate, materialise, with_scalars
from kerbscope.plans import recurring, runs
from kerbscope.plans.publishing import PublishedRuns, RunRejectedError
from kerbscope.session import new_work_folder
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.run_folder import RunFolder


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw records to patrol routes and return a one-row summary."""
    run = runs.run_dataset(Dataset(spark, data_dir))
    distance = aggregate(run.load("routes"), route_distance_km="sum(distance_km)")
    return with_scalars(runs.combined_statistics(run), distance).selectExpr(
        "cleaning.raw_records",
        "cleaning.parking_violation_events",
        "cleaning.outlier_events_dropped",
        "features.location_feature_rows",
        "features.repeat_offender_rows",
        "features.chronic_offenders_5_plus",
        "clustering.noise_grid_cells",
        "clustering.hotspot_count",
        "scoring.graph_edges",
        "scoring.top_hotspot.cluster_id AS top_cluster_id",
        "scoring.top_hotspot.impact_score AS top_impact_score",
        "patrols.optimized_coverage_score",
        "patrols.coverage_improvement_pct",
        "route_distance_km",
    )


def resume_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after the features stage, resume it from its folder alone, and list its tables."""
    folder = runs.run_dataset(Dataset(spark, data_dir), ["cleaning", "features"]).path
    reopened = RunFolder(spark, folder)
    runs.resume(reopened)
    return runs.table_inventory(reopened)


def refresh_hotspot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a saved run with later deliveries and return each hotspot's rank change."""
    dataset = Dataset(spark, data_dir)
    run = runs.run_dataset(dataset)
    recurring.refresh_run(run, dataset.updates)
    return run.load("rank_changes")


def publish_run_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published table totals after a successful run, a failed rerun and its retry."""
    dataset = Dataset(spark, data_dir)
    location = new_work_folder(spark, "published")
    initial_source = runs.table_source(dataset.path("violation_records"))
    full_source = runs.table_source(
        dataset.path("violation_records"), dataset.path("record_updates")
    )

    def reject(run: RunFolder) -> None:
        raise RunRejectedError(f"The drill stops the run in {run.path}.")

    attempts = [
        (initial_source, {}),
        (full_source, {"clustering": reject}),
        (full_source, {}),
    ]
    snapshots = []
    for run_number, (source, gates) in enumerate(attempts, start=1):
        with suppress(RunRejectedError):
            PublishedRuns(spark, location).publish(source, dataset.settings, gates)
        totals = PublishedRuns(spark, location).table_totals()
        snapshots.append(
            materialise(totals.selectExpr(f"{run_number} AS after_run", "*"))
        )
    return reduce(DataFrame.union, snapshots)
