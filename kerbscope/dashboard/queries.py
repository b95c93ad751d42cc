"""Named queries for the dashboard. Each reads from a ``Dataset`` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbscope.dashboard import map_layers, what_if
from kerbscope.dashboard.saved_run import (
    Dashboard,
    build_removal_scenarios,
    load_ranking,
)
from kerbscope.patrols.queries import patrol_stops
from kerbscope.plans.runs import run_dataset
from kerbscope.plans.study import Study
from kerbscope.sources.dataset import Dataset


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics from the saved outputs of a full run."""
    return Dashboard.load(run_dataset(Dataset(spark, data_dir))).headlines()


def hotspot_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 hotspots by impact score, with the metrics behind their rank."""
    return what_if.leaderboard(Study.of(spark, data_dir).ranked)


def what_if_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard for each scenario after removing its selected hotspots."""
    removals = Dataset(spark, data_dir).what_if_picks
    ranked_hotspots = Study.of(spark, data_dir).ranked
    return what_if.get_remaining_hotspots(
        ranked_hotspots.select("rank", "cluster_id", "impact_score", "point_count"),
        removals,
    )


def what_if_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact removed in each scenario by clearing its selected hotspots."""
    removals = Dataset(spark, data_dir).what_if_picks
    return what_if.removed_burden(Study.of(spark, data_dir).ranked, removals)


def what_if_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map layer of the top 250 remaining hotspots per scenario, with recomputed bands."""
    removals = Dataset(spark, data_dir).what_if_picks
    return map_layers.build_what_if_layers(Study.of(spark, data_dir).ranked, removals)


def saved_run_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the burden, leaderboard and map per removable hotspot, using only saved outputs."""
    return build_removal_scenarios(load_ranking(run_dataset(Dataset(spark, data_dir))))


def score_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map layer of the 250 top-ranked hotspots, with impact bands and marker sizes."""
    return map_layers.build_score_layer(Study.of(spark, data_dir).ranked)


def density_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map layer of the 200 busiest hotspots, with marker sizes and captions."""
    return map_layers.build_density_layer(
        Study.of(spark, data_dir, measures=()).hotspots
    )


def route_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map layer of patrol stops, with route labels, impact bands and marker sizes."""
    return map_layers.build_route_layer(patrol_stops(spark, data_dir))
