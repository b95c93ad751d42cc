"""Estimate daytime violations that go unrecorded because daytime patrol coverage is low.

Ticket counts reflect the violation rate times patrol effort. Effort is measured in device-hours: a
device that issues a ticket in any of a hotspot's districts counts as patrolling there for that
clock hour. The hotspot's events per daytime device-hour are then extrapolated to the missing
effort. A stationary device is treated as a camera: it is always on, so it misses nothing and is
excluded from patrol effort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.features.fields import CELL_KEY
from kerbscope.functions.times import DAY_PARTS
from kerbscope.hotspots.clustering import drop_noise
from kerbscope.operators.frames import aggregate, assign, materialise, with_scalars
from kerbscope.operators.joins import lookup_join

# A district is a square of 2^3 cells a side, about 1.3 km.
_DISTRICT_BITS = 3
_DISTRICT_KEY = ("district_row", "district_col")

# Prior strength: the device-hours at which a hotspot's own rate and the prior have equal weight.
_PRIOR_HOURS = 10

# Camera thresholds: active days in the device's modal cell, and share of events in or next to it.
_CAMERA_MIN_DAYS = 7
_CAMERA_MIN_SHARE = 0.95

_NORMAL_95TH_PERCENTILE = 1.645


def estimate_unseen_daytime(tagged_events: DataFrame) -> DataFrame:
    """Estimate the additional events per hotspot had daytime been patrolled like other hours.

    With little daytime effort, a hotspot's rate shrinks towards its all-day rate, scaled by the
    city-wide daytime ratio. ``unseen_low`` and ``unseen_high`` bound a 90% interval for the
    uncertainty in that rate. The estimate assumes that additional patrols would find events at the
    current rate, so it is biased upwards where patrols deter violations. A hotspot with only camera
    or untimed events has no missing hours and no unseen events, and its rate is null.
    """
    enriched_events = assign(
        lookup_join(tagged_events, fixed_devices(tagged_events), ["device_id"], "left"),
        by_patrol="hour IS NOT NULL AND is_fixed IS NULL",
        district_row=f"shiftright(grid_row, {_DISTRICT_BITS})",
        district_col=f"shiftright(grid_col, {_DISTRICT_BITS})",
    )
    device_hours = (
        enriched_events.where("by_patrol")
        .select(*_DISTRICT_KEY, "device_id", "event_date", "hour", "is_daytime")
        .distinct()
    )
    effort = aggregate(
        device_hours, _DISTRICT_KEY, day_hours="count_if(is_daytime)", hours="count(*)"
    )
    event_counts = aggregate(
        drop_noise(enriched_events),
        ["cluster_id", *_DISTRICT_KEY],
        daytime_events="count_if(is_daytime)",
        camera_events="count(is_fixed)",
        day_events="count_if(by_patrol AND is_daytime)",
        events="count_if(by_patrol)",
    )
    count_cols = (
        "daytime_events",
        "camera_events",
        "day_events",
        "events",
        "day_hours",
        "hours",
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_cols}
    hotspots = materialise(
        aggregate(
            lookup_join(event_counts, effort, _DISTRICT_KEY, "left"),
            ["cluster_id"],
            **sum_exprs,
        )
    )

    hotspots = assign(hotspots, usual="try_divide(events, hours)")
    city_ratio = aggregate(
        hotspots, day_ratio="(sum(day_events) + 1) / (sum(day_hours * usual) + 1)"
    )
    first_hour, last_hour = DAY_PARTS["daytime"]
    daytime_hours = last_hour - first_hour + 1
    shortfall = (
        f"(hours - day_hours) * {daytime_hours} / {24 - daytime_hours} - day_hours"
    )
    rates = assign(
        with_scalars(hotspots, city_ratio),
        evidence=f"nullif(day_events + {_PRIOR_HOURS} * day_ratio * usual, 0)",
        missing=f"IF(events > 0, greatest({shortfall}, 0D), 0D)",
    )
    rates = assign(rates, rate=f"evidence / (day_hours + {_PRIOR_HOURS})")
    return assign(rates, unseen="coalesce(rate * missing, 0D)").selectExpr(
        "cluster_id",
        "daytime_events",
        "camera_events",
        "day_hours AS daytime_device_hours",
        "hours - day_hours AS other_device_hours",
        "missing AS missing_device_hours",
        "rate AS events_per_device_hour",
        "unseen AS unseen_daytime_events",
        f"unseen * least({_gamma_quantile(-_NORMAL_95TH_PERCENTILE)}, 1D) AS unseen_low",
        f"unseen * greatest({_gamma_quantile(_NORMAL_95TH_PERCENTILE)}, 1D) AS unseen_high",
    )


def fixed_devices(tagged_events: DataFrame) -> DataFrame:
    """Return ``device_id`` and ``is_fixed`` for devices that were stationary over many days."""
    device_cells = materialise(
        aggregate(
            tagged_events.where("device_id IS NOT NULL"),
            ["device_id", *CELL_KEY],
            events="count(*)",
            days="count(DISTINCT event_date)",
        )
    )
    modal_cells = aggregate(
        device_cells,
        ["device_id"],
        home="max(struct(events, days, grid_row, grid_col))",
    )
    is_near = " AND ".join(f"abs({axis} - home.{axis}) <= 1" for axis in CELL_KEY)
    is_stationary = (
        f"sum(IF({is_near}, events, 0)) >= {_CAMERA_MIN_SHARE} * sum(events)"
    )
    candidates = lookup_join(
        device_cells,
        modal_cells.where(f"home.days >= {_CAMERA_MIN_DAYS}"),
        ["device_id"],
    )
    return aggregate(candidates, ["device_id"], is_fixed=is_stationary).where(
        "is_fixed"
    )


def _gamma_quantile(normal_quantile: float) -> str:
    """Build SQL for a rate quantile as a multiple of the mean (Wilson and Hilferty, 1931)."""
    return f"pow(greatest(1 - 1 / (9 * evidence) + {normal_quantile}D / sqrt(9 * evidence), 0D), 3)"
