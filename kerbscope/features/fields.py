"""Location and time columns derived from each event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions.geo import grid_index
from kerbscope.functions.times import (
    DAY_PARTS,
    date_of,
    hour_of,
    in_day_part,
    weekday_name,
)
from kerbscope.operators.frames import assign
from kerbscope.settings import DEFAULTS, Settings

CELL_KEY = ("grid_row", "grid_col")


def with_cell_key(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``CELL_KEY`` columns, derived from each event's coordinates."""
    return assign(
        events,
        grid_row=grid_index("latitude", settings.grid_size),
        grid_col=grid_index("longitude", settings.grid_size),
    )


def with_time_fields(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``event_date``, ``hour``, ``day_of_week`` and a flag for each part of the day.

    Events with a null timestamp get null time columns and false flags.
    """
    dated_events = assign(
        events,
        event_date=date_of("created_datetime", settings.time_zone),
        hour=hour_of("created_datetime", settings.time_zone),
    )
    flags = {f"is_{part}": in_day_part("hour", part) for part in DAY_PARTS}
    return assign(dated_events, day_of_week=weekday_name("event_date"), **flags)
