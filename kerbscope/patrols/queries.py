"""Named patrol queries over a ``Dataset`` folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbscope.patrols import coverage, effort, requests, routes, shifts
from kerbscope.plans import stages
from kerbscope.plans.study import Study
from kerbscope.sources.dataset import Dataset
from kerbscope.sources.run_folder import RunFolder


def plan_patrols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 5 and return the saved routes of three units through the top 30 hotspots."""
    study = Study.of(spark, data_dir)
    run = RunFolder(spark)
    run.save(ranked_hotspots=study.ranked)
    stages.plan_patrols(run, study.settings)
    return run.load("routes")


def patrol_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's stops in visit order, with the distance of each leg."""
    return routes.route_stops(routes.plan_routes(Study.of(spark, data_dir).ranked))


def coverage_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the impact covered by the top 30 hotspots by score and the top 30 by density."""
    return coverage.coverage_gain(Study.of(spark, data_dir).ranked)


def coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the impact covered by score and by density for every number of patrolled hotspots."""
    return coverage.coverage_curve(Study.of(spark, data_dir).ranked)


def requested_patrol_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan routes for each request using its station, ``top_k``, ``units`` and start point."""
    return routes.route_summaries(
        _plan_requested_routes(spark, data_dir), requests.ROUTE_KEY
    )


def shortened_patrol_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder each requested route to reduce its distance while covering the same hotspots."""
    return requests.compare_optimised_routes(_plan_requested_routes(spark, data_dir))


def observed_patrol_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed shifts of ticketing devices, with distance and impact covered."""
    study = Study.of(spark, data_dir).keeping_events(
        "source_order", "violation", "device_id"
    )
    return shifts.observed_shifts(study.tagged_events, study.ranked)


def patrol_effort_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ticket counts with logged duty time per station and hour of the day."""
    duties = Dataset(spark, data_dir).device_duties
    return effort.effort_by_hour(duties, Study.of(spark, data_dir).events)


def _plan_requested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study.of(spark, data_dir)
    area_study = replace(
        study, events=requests.explode_areas(study.events), by=requests.AREA_KEY
    )
    return requests.plan_requests(
        Dataset(spark, data_dir).patrol_requests, area_study.ranked
    )
