"""Analysis parameters, with defaults for the city the project was built for."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

# The offence labels that count as parking violations.
PARKING_LABELS = (
    "WRONG PARKING",
    "NO PARKING",
    "PARKING IN A MAIN ROAD",
    "PARKING ON FOOTPATH",
    "DOUBLE PARKING",
    "PARKING NEAR ROAD CROSSING",
    "PARKING NEAR BUSTOP/SCHOOL/HOSPITAL ETC",
    "PARKING NEAR TRAFFIC LIGHT OR ZEBRA CROSS",
    "PARKING OPPOSITE TO ANOTHER PARKED VEHICLE",
    "PARKING OTHER THAN BUS STOP",
)

_POSITIVE_FIELDS = (
    "grid_size",
    "chronic_records",
    "listed_vehicle_types",
    "eps_km",
    "min_samples",
    "sample_size",
    "graph_neighbours",
    "vehicle_width_m",
    "lane_width_m",
    "top_k",
    "units",
)


@dataclass(frozen=True)
class Box:
    """The city's bounding box in degrees, with inclusive bounds."""

    min_lat: float = 12.7
    max_lat: float = 13.2
    min_lon: float = 77.3
    max_lon: float = 77.8

    def __post_init__(self) -> None:
        if self.min_lat > self.max_lat or self.min_lon > self.max_lon:
            raise ValueError(f"The box is empty: {self}")


@dataclass(frozen=True)
class Weights:
    """The weight of each normalised factor in a hotspot's impact score."""

    density: float = 0.25
    capacity_loss: float = 0.20
    centrality: float = 0.35
    recurrence: float = 0.20


@dataclass(frozen=True)
class Settings:
    """All parameters that affect the results of a run.

    Attributes:
        labels: Offence labels kept by cleaning, matched exactly.
        python_lists: Whether to also accept label lists written as Python list literals.
        time_layouts: Extra timestamp formats, such as ``DD/MM/YYYY hh:mm``; see ``parse_layouts``.
        box: Bounding box; records located outside it are dropped.
        grid_size: Side length of a grid cell in degrees.
        time_zone: Time zone for dates, hours and day parts, regardless of the session time zone.
        chronic_records: Minimum number of records for a vehicle to be a chronic offender.
        listed_vehicle_types: Maximum number of vehicle types listed per offender.
        eps_km: Maximum distance between two neighbouring cells.
        min_samples: Minimum number of neighbours, including itself, for a cell to be a core point.
        sample_size: Number of clustered cells sampled for the silhouette score.
        sample_seed: Random seed for that sample.
        graph_neighbours: Number of nearest neighbours each hotspot is linked to in the graph.
        vehicle_width_m: Road width occupied by a parked vehicle.
        lane_width_m: Width of one lane.
        weights: Factor weights for the impact score.
        top_k: Number of top-ranked hotspots to patrol.
        units: Number of patrol units to split those hotspots across.
    """

    labels: tuple[str, ...] = PARKING_LABELS
    python_lists: bool = False
    time_layouts: tuple[str, ...] = ()
    box: Box = Box()
    grid_size: float = 0.0015
    time_zone: str = "UTC"
    chronic_records: int = 5
    listed_vehicle_types: int = 3
    eps_km: float = 0.12
    min_samples: int = 3
    sample_size: int = 5000
    sample_seed: int = 42
    graph_neighbours: int = 4
    vehicle_width_m: float = 2.0
    lane_width_m: float = 3.5
    weights: Weights = Weights()
    top_k: int = 30
    units: int = 3

    def __post_init__(self) -> None:
        for name in _POSITIVE_FIELDS:
            if not getattr(self, name) > 0:
                raise ValueError(
                    f"{name} must be positive, not {getattr(self, name)!r}"
                )

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a JSON-like mapping, using defaults for missing keys."""
        nested_fields = {
            "labels": tuple(values.get("labels", PARKING_LABELS)),
            "time_layouts": tuple(values.get("time_layouts", ())),
            "box": Box(**values.get("box", {})),
            "weights": Weights(**values.get("weights", {})),
        }
        return cls(**{**values, **nested_fields})


DEFAULTS = Settings()
