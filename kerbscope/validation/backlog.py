"""The backlog of tickets awaiting validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.cleaning.events import SOURCE_ORDER, with_parsed_timestamps
from kerbscope.functions.times import date_of
from kerbscope.operators.frames import aggregate, assign, first_per_key, over
from kerbscope.settings import DEFAULTS, Settings


def get_dated_tickets(records: DataFrame) -> DataFrame:
    """Return the first record per ticket id, for any offence, if its creation time is parseable."""
    deduplicated = first_per_key(records.where("id IS NOT NULL"), ["id"], SOURCE_ORDER)
    return with_parsed_timestamps(deduplicated).where("created_datetime IS NOT NULL")


def validation_backlog(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count opened, validated and pending tickets per station for each day with activity.

    A validation dated before its ticket is counted on the ticket's creation date.
    """
    ticket_dates = get_dated_tickets(records).selectExpr(
        "police_station",
        f"{date_of('created_datetime', settings.time_zone)} AS opens",
        f"{date_of('validation_timestamp', settings.time_zone)} AS closes",
    )
    changes = ticket_dates.selectExpr(
        "police_station",
        """stack(2, opens, true, IF(closes < opens, opens, closes), false)
           AS (backlog_date, is_opening)""",
    )
    daily_counts = aggregate(
        changes.where("backlog_date IS NOT NULL"),
        ["police_station", "backlog_date"],
        opened="count_if(is_opening)",
        validated="count_if(NOT is_opening)",
    )
    # Window partitions stay small: each station has one row per day, regardless of ticket volume.
    running_window = over(["police_station"], ["backlog_date"])
    return assign(daily_counts, waiting=f"sum(opened - validated) {running_window}")
