"""Named clustering queries over a ``Dataset`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.features.cells import compute_cell_features
from kerbscope.hotspots import (
    clustering,
    density_peaks,
    persistence,
    quality,
    significance,
)
from kerbscope.plans import stages
from kerbscope.plans.study import Study
from kerbscope.sources.run_folder import RunFolder


def detect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 and return the saved hotspots, each a density-based cluster of grid cells."""
    study = Study.of(spark, data_dir)
    run_folder = RunFolder(spark)
    run_folder.save(cells=compute_cell_features(study.events, study.settings))
    stages.detect_hotspots(run_folder, study.settings)
    return run_folder.load("hotspots")


def cell_radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of grid cells within the clustering radius of each other."""
    return clustering.find_neighbour_pairs(Study.of(spark, data_dir, measures=()).cells)


def cluster_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grid cell with its cluster id, or -1 for noise."""
    return Study.of(spark, data_dir, measures=()).clustered_cells.drop(
        "grid_lat", "grid_lon"
    )


def clustering_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering parameters and the counts of clustered and noise cells."""
    return clustering.summarize_clustering(
        Study.of(spark, data_dir, measures=()).clustered_cells
    )


def cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of at most 5,000 clustered cells."""
    return quality.cluster_sample(
        Study.of(spark, data_dir, measures=()).clustered_cells
    )


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample's mean silhouette score as an overall clustering quality metric."""
    return quality.sampled_silhouette(
        Study.of(spark, data_dir, measures=()).clustered_cells
    )


def hotspot_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silhouette scores per hotspot, computed from all of its cells."""
    return quality.compute_hotspot_silhouette(
        Study.of(spark, data_dir, measures=()).clustered_cells
    )


def noise_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noise cells with their violation counts and nearest hotspots."""
    study = Study.of(spark, data_dir, measures=())
    return quality.build_noise_cell_report(study.clustered_cells, study.hotspots)


def cluster_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clustering results across four radii and three minimum neighbour counts."""
    return clustering.sweep_parameters(Study.of(spark, data_dir, measures=()).cells)


def kerb_level_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hotspots on a 10x finer grid to locate individual blocked kerb segments."""
    study = Study.of(spark, data_dir, ["distinct_days"]).at_kerb_level()
    return study.hotspots.drop("min_lat", "max_lat", "min_lon", "max_lon")


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link hotspots across consecutive months to distinguish persistent hotspots from new ones."""
    monthly_study = Study.of(spark, data_dir, measures=()).per_month()
    return persistence.compute_hotspot_persistence(monthly_study.clustered_cells)


def variable_density_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hotspots with an adaptive radius: small in the city centre, large in the suburbs."""
    cells = Study.of(spark, data_dir, measures=()).cells
    return density_peaks.aggregate_peak_hotspots(density_peaks.cluster_by_peaks(cells))


def space_time_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each cell and week for a statistically significant concentration of violations."""
    return significance.compute_space_time_significance(
        Study.of(spark, data_dir).events
    )
