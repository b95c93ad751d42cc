"""Named hotspot ranking queries that run against a ``Dataset`` folder."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from kerbscope.features.cells import ALL_MEASURES, SCORING_MEASURES
from kerbscope.hotspots.clustering import aggregate_hotspots
from kerbscope.plans import stages
from kerbscope.plans.study import Study
from kerbscope.scoring import backtest, impact
from kerbscope.sources.run_folder import RunFolder

_RANKING_COLUMNS = (
    "cluster_id",
    "rank",
    "centroid_lat",
    "centroid_lon",
    "point_count",
    "grid_cell_count",
    "distinct_days",
    "betweenness_centrality",
    "capacity_loss_proxy",
    "impact_score",
)
_TOP_COLUMNS = (
    "cluster_id",
    "centroid_lat",
    "centroid_lon",
    "point_count",
    "betweenness_centrality",
    "impact_score",
)


def score_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 4 and return its main output: the saved hotspots ranked by congestion impact."""
    study = Study.of(spark, data_dir, ALL_MEASURES)
    run = RunFolder(spark)
    run.save(hotspots=aggregate_hotspots(study.clustered_cells))
    stages.rank_hotspots(run, study.settings)
    return run.load("ranked_hotspots")


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph size, the scoring weights and the top-ranked hotspot."""
    study = Study.of(spark, data_dir)
    return impact.scoring_summary(study.ranked, study.edges, study.settings).selectExpr(
        "ranked_hotspots",
        "graph_nodes",
        "graph_edges",
        *(
            f"weights.{factor} AS weight_{factor}"
            for factor in asdict(study.settings.weights)
        ),
        *(f"top_hotspot.{column} AS top_{column}" for column in _TOP_COLUMNS),
    )


def monthly_hotspot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and rank hotspots separately for each month."""
    return (
        Study.of(spark, data_dir).per_month().ranked.select("month", *_RANKING_COLUMNS)
    )


def station_hotspot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and rank hotspots separately for each police station."""
    station_study = Study.of(spark, data_dir).per(police_station="police_station")
    return station_study.ranked.select("police_station", *_RANKING_COLUMNS)


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the ranking changes when one factor is dropped or only density is used."""
    study = Study.of(spark, data_dir)
    return impact.weight_sensitivity(
        study.ranked, impact.alternative_weightings(study.settings.weights)
    )


def daytime_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspots whose share of daytime enforcement is below the citywide share."""
    study = Study.of(spark, data_dir, [*SCORING_MEASURES, "daytime_count"])
    return impact.daytime_blind_spots(study.ranked, study.cells)


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's share of events at the prior month's top hotspots by score or density."""
    monthly_study = Study.of(spark, data_dir).per_month()
    return backtest.ranking_backtest(
        monthly_study.clustered_cells, monthly_study.ranked
    )
