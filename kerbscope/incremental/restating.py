"""Month-partitioned events that are restated when their tickets are corrected.

``merges.append_new_events`` never updates an existing event. Here, a ticket's latest version
replaces all of its earlier events, so changing its location, labels or timestamp leaves no stale
rows. An index maps each ticket to the months in which it has events, so only the partitions that
gain or lose events are read and rewritten.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbscope.cleaning.events import EVENT_KEY, clean_events
from kerbscope.functions.literals import day
from kerbscope.functions.times import date_of, month_of
from kerbscope.incremental import merges
from kerbscope.operators.frames import aggregate, assign, materialise, over, row_count
from kerbscope.operators.joins import (
    DuplicateSplit,
    semi_join_batch,
    anti_join_batch,
    split_duplicate_candidates,
)
from kerbscope.settings import DEFAULTS, Settings
from kerbscope.sources.key_index import KeyIndex
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.monthly_table import MonthlyTable, collect_month_partitions
from kerbscope.sources.schema import with_source_columns


class RestatedEvents:
    """Store for ``monthly`` events and record ``versions``. On failure, retry the last call."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self.monthly = MonthlyTable(spark, f"{folder}/monthly_events")
        self.versions = merges.open_version_table(spark, f"{folder}/versions")
        # Each layer has the same number as the ``versions`` layer it was derived from.
        self._ticket_months = LayeredTable(spark, f"{folder}/ticket_months", ["id"])
        self._month_index = KeyIndex(self._ticket_months, ["id", "months"])

    def load(self, records: DataFrame) -> None:
        """Ingest the initial load, unless it has already been ingested."""
        if self.monthly.versions.current() is None:
            # Duplicate versions and events both imply a duplicate id, so one check serves both.
            unique_rows, duplicate_candidates = split_duplicate_candidates(
                merges.as_initial_delivery(records), ["id"]
            )
            initial_load = DuplicateSplit(
                unique_rows, materialise(duplicate_candidates)
            )
            if self.versions.last_layer() is None:
                merges.upsert_versions(self.versions, initial_load)
            self._publish((), self._events(initial_load), layer=0)
        self._start_index()

    def correct(self, updates: DataFrame) -> None:
        """Replace the events of every ticket that is new or has a newer version in ``updates``.

        Updates with a null id are ignored. Applying several deliveries in one batch is equivalent
        to applying them sequentially.
        """
        self._check_time_zone()
        self._start_index()
        processed_layer = self._covered_layer()
        merges.upsert_versions(self.versions, merges.as_delivery(updates))
        revised = materialise(
            self.versions.newest(self.versions.written(processed_layer, None))
        )
        if row_count(revised) == 0:
            return
        # Each ticket has exactly one latest version, so there are no duplicate ids.
        tickets = DuplicateSplit(single=revised, doubtful=revised.limit(0))
        new_events = materialise(self._events(tickets.transform(with_source_columns)))
        # Skip later index layers: they come from attempts whose partitions were never published.
        stale_months = self._month_index.lookup(
            revised, through=processed_layer
        ).selectExpr("inline(months)")
        months = collect_month_partitions(
            stale_months.union(new_events.select("month"))
        )
        revised_ids = revised.select("id")
        layer = self.versions.last_layer()
        unchanged_events = anti_join_batch(self.monthly.read(months), revised, ["id"])
        self._index_months(new_events, revised_ids, layer)
        self._publish(
            months,
            new_events.hint("rebalance", "month").unionByName(unchanged_events),
            layer,
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the events in an inclusive date range, reading only the matching partitions."""
        if end_date < start_date:
            raise ValueError(
                f"The period ends on {end_date}, before it begins on {start_date}."
            )
        self._check_time_zone()
        event_date = date_of("created_datetime", self.settings.time_zone)
        return self.monthly.read().where(
            f"month >= {day(start_date.replace(day=1))} AND month <= {day(end_date)}"
            f" AND {event_date} >= {day(start_date)} AND {event_date} <= {day(end_date)}"
        )

    def latest(self, num_days: int) -> DataFrame:
        """Return the events in the ``num_days`` days ending on the latest event date.

        The result is empty if no event has a timestamp. Finding the latest date scans one column
        of the latest month partition.
        """
        if num_days < 1:
            raise ValueError("A period needs at least one day.")
        self._check_time_zone()
        latest_partition = self.monthly.newest_month()
        event_date = date_of("created_datetime", self.settings.time_zone)
        end_date = aggregate(latest_partition, last=f"max({event_date})").first().last
        return (
            latest_partition
            if end_date is None
            else self.between(end_date - timedelta(num_days - 1), end_date)
        )

    def changes(self) -> DataFrame:
        """Return current events and withdrawn initial-load events, each with a ``change`` type.

        ``change`` is ``kept`` if the ticket was never revised, otherwise ``added``, ``replaced`` or
        ``withdrawn``. Kept events are not shuffled.
        """
        current_events = self.monthly.read()
        initial_events = self.monthly.read(version=self.monthly.versions.first())
        revised_ids = self.versions.written(0, None).select("id")
        before = assign(
            semi_join_batch(initial_events, revised_ids, ["id"]), change="'withdrawn'"
        )
        after = assign(
            current_events.where("delivery_no IS NOT NULL"), change="'added'"
        )
        combined = assign(
            before.unionByName(after), is_in_both=f"count(*) {over(EVENT_KEY)} = 2"
        )
        changed = combined.where("change = 'added' OR NOT is_in_both")
        changed = assign(changed, change="IF(is_in_both, 'replaced', change)").drop(
            "is_in_both"
        )
        return assign(
            current_events.where("delivery_no IS NULL"), change="'kept'"
        ).unionByName(changed)

    def _publish(self, months: Collection[str], events: DataFrame, layer: int) -> None:
        time_zone = self.settings.time_zone
        self.monthly.replace(months, events, versions_layer=layer, time_zone=time_zone)

    def _check_time_zone(self) -> None:
        """Reject a time zone mismatch, which would mispartition events near a month boundary."""
        stored_zone = self.monthly.current().note.get(
            "time_zone", self.settings.time_zone
        )
        if stored_zone != self.settings.time_zone:
            raise ValueError(
                f"The months are those of {stored_zone}, not of {self.settings.time_zone}."
            )

    def _covered_layer(self) -> int:
        return self.monthly.current().note["versions_layer"]

    def _start_index(self) -> None:
        if self._ticket_months.last_layer() is None:
            events = self.monthly.read().where("id IS NOT NULL")
            self._index_months(
                events, events.select("id").limit(0), self._covered_layer()
            )

    def _index_months(
        self, events: DataFrame, cleared_ids: DataFrame, layer: int
    ) -> None:
        """Index the months of each ticket in ``events``; other ``cleared_ids`` get an empty set.

        A ticket has one event per label, so its number of months is bounded by the label count.
        """
        ticket_months = events.selectExpr("id", "struct(month) AS place")
        ticket_months = ticket_months.union(cleared_ids.selectExpr("id", "NULL"))
        self._ticket_months.write(
            aggregate(ticket_months, ["id"], months="collect_set(place)"), layer
        )
        self._month_index.update()

    def _events(self, records: DuplicateSplit) -> DataFrame:
        events = clean_events(
            records, self.settings, merges.DELIVERY_ORDER, in_place=True
        )
        return assign(
            events, month=month_of("created_datetime", self.settings.time_zone)
        )
