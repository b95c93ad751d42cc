"""A lazy pipeline from events to ranked hotspots, for queries that need no saved outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbscope.activity.drill_down import tag_events
from kerbscope.cleaning.events import clean_events
from kerbscope.features.cells import SCORING_MEASURES, compute_cell_features
from kerbscope.functions.times import month_of
from kerbscope.hotspots.clustering import cluster_cells, aggregate_hotspots
from kerbscope.network.graph import hotspot_graph
from kerbscope.operators.frames import assign, materialise
from kerbscope.scoring.impact import score_hotspots
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.dataset import Dataset

# A grid ten times finer than the default, which resolves individual kerb segments.
KERB_GRID_SIZE = 0.00015
KERB_EPS_KM = 0.025

_SCORING_INPUTS = ("latitude", "longitude", "created_datetime", "junction_name")


@dataclass(frozen=True, eq=False)
class Study:
    """The DataFrames derived from a set of events, each computed on first access.

    DataFrames that downstream steps read more than once are checkpointed.

    Attributes:
        events: Cleaned events.
        settings: The parameters for all steps.
        by: Non-null event columns to group by. Each group is analysed independently.
        measures: The cell measures to compute; scoring requires at least ``SCORING_MEASURES``.
    """

    events: DataFrame
    settings: Settings = DEFAULTS
    by: Sequence[str] = ()
    measures: Sequence[str] = SCORING_MEASURES

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        measures: Sequence[str] = SCORING_MEASURES,
    ) -> Study:
        """Create a study from all records in a ``Dataset`` folder."""
        dataset = Dataset(spark, data_dir)
        return cls(
            clean_events(dataset.records, dataset.settings),
            dataset.settings,
            measures=measures,
        )

    def per(self, **group_exprs: str) -> Study:
        """Return a copy also grouped by the named expressions, dropping events with a null key."""
        events = assign(self.events, **group_exprs).dropna(subset=list(group_exprs))
        return replace(self, events=events, by=(*self.by, *group_exprs))

    def per_month(self) -> Study:
        """Return a copy also grouped by ``month``."""
        return self.per(month=month_of("created_datetime", self.settings.time_zone))

    def at_kerb_level(self) -> Study:
        """Return a copy that uses the kerb-level grid size and clustering radius."""
        kerb_settings = replace(
            self.settings, grid_size=KERB_GRID_SIZE, eps_km=KERB_EPS_KM
        )
        return replace(self, settings=kerb_settings)

    def keeping_events(self, *columns: str) -> Study:
        """Return a copy with the events checkpointed, for queries that read them more than once.

        Only the grouping columns, the scoring inputs and the given ``columns`` are selected.
        """
        selected_cols = dict.fromkeys([*self.by, *_SCORING_INPUTS, *columns])
        return replace(self, events=materialise(self.events.select(*selected_cols)))

    @cached_property
    def cells(self) -> DataFrame:
        """Cell features, one row per grid cell."""
        return materialise(
            compute_cell_features(self.events, self.settings, self.by, self.measures)
        )

    @cached_property
    def clustered_cells(self) -> DataFrame:
        """The cells with their cluster assignments."""
        return materialise(cluster_cells(self.cells, self.settings, self.by))

    @cached_property
    def hotspots(self) -> DataFrame:
        """Hotspot aggregates, one row per cluster."""
        return materialise(aggregate_hotspots(self.clustered_cells, self.by))

    @cached_property
    def edges(self) -> DataFrame:
        """The edges of the hotspot graph."""
        return materialise(hotspot_graph(self.hotspots, self.settings, self.by))

    @cached_property
    def ranked(self) -> DataFrame:
        """The hotspots with their scores and rank."""
        return materialise(
            score_hotspots(self.hotspots, self.edges, self.settings, self.by)
        )

    @cached_property
    def tagged_events(self) -> DataFrame:
        """The events enriched with their time fields, cell and cluster."""
        return tag_events(self.events, self.clustered_cells, self.settings, self.by)
