"""Stream-stream join of unvalidated tickets with later updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbscope.functions.times import hours_between, parse_timestamp
from kerbscope.operators.frames import assign
from kerbscope.streaming.arrivals import (
    AVAILABLE_NOW_TRIGGER,
    StateSizing,
    Trigger,
    start,
)

_SCHEMA = """
    source_order long, update_order long, id string, validation_status string, lag_hours double"""


class ValidationMatchJob:
    """A stream-stream join that finds the validations within ``deadline_hours`` of each ticket.

    Either side may arrive first, with any delay. Tickets are salted into ``StateSizing.salts`` buckets
    and every update is replicated to all of them, so a frequently resent id does not skew one task.
    """

    record_inputs = ("source_order", "id", "created_datetime", "validation_timestamp")
    update_inputs = (
        "update_order",
        "delivery_no",
        "id",
        "validation_status",
        "validation_timestamp",
    )

    def __init__(
        self, spark: SparkSession, folder: str, deadline_hours: int = 14 * 24
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.deadline_hours = deadline_hours

    def start(
        self,
        records: DataFrame,
        updates: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        sizing: StateSizing = StateSizing(),
    ) -> StreamingQuery:
        """Start a query that appends every pending ticket, and every match once both sides arrive."""
        num_salts = sizing.kept_in(self.spark, self.folder).salts
        pending = records.where(
            "id IS NOT NULL AND validation_timestamp IS NULL"
        ).selectExpr(
            "source_order",
            "id",
            f"{parse_timestamp('created_datetime')} AS created",
            f"pmod(hash(source_order), {num_salts}) AS salt",
        )
        pending = pending.where("created IS NOT NULL")
        validations = updates.selectExpr(
            "update_order",
            "id",
            "validation_status",
            f"{parse_timestamp('validation_timestamp')} AS validated",
        ).where("validated IS NOT NULL")
        validations = assign(validations, salt=f"explode(sequence(0, {num_salts - 1}))")

        joined = pending.join(validations, ["id", "salt"])
        matches = assign(joined, lag_hours=hours_between("created", "validated"))
        matches = matches.where(
            f"lag_hours >= 0 AND lag_hours <= {self.deadline_hours}"
        )
        output_df = matches.unionByName(pending, allowMissingColumns=True).drop(
            "salt", "created", "validated"
        )
        writer = output_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/matches"
        )
        return start(self.spark, writer, self.folder, trigger, sizing)

    def result(self) -> DataFrame:
        """Return the matches so far, plus one row with null update columns per unmatched ticket."""
        output_df = self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/matches")
        matches = output_df.where("update_order IS NOT NULL")
        matched_keys = matches.select("source_order").distinct()
        return matches.unionByName(
            output_df.where("update_order IS NULL").join(
                matched_keys, "source_order", "anti"
            )
        )
