"""Row numbers, running sums and lagged values for groups of any size.

A plain window sends a whole group to one task. Here a large group is split into slices along its
sort order. Windows run within each slice, and a summary table with one row per slice carries the
totals or last values of earlier slices across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbscope.operators.frames import aggregate, assign, group_key, materialise, over
from kerbscope.operators.joins import lookup_join
from kerbscope.session import task_rows

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with totally ordered groups, built by ``order_groups`` or ``order_by_slices``.

    If ``slices`` is not 0, the ``_slice`` column holds the group key and slice number for rows of
    a split group, and null for all other rows; it has at most ``slices`` distinct values.
    """

    frame: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    slices: int = 0

    def numbered(self, name: str) -> OrderedGroups:
        """Add the row number within each group, starting at 1."""
        return self.running_sums(**{name: "1"})

    def running_sums(self, **expressions: str) -> OrderedGroups:
        """Add cumulative sums of non-null expressions within each group, including the current row."""
        window = self._window(_CUMULATIVE_FRAME)
        sums = {name: f"sum({expr}) {window}" for name, expr in expressions.items()}
        if not self.slices:
            return replace(self, frame=assign(self.frame, **sums))
        slice_totals = {name: f"sum({expr})" for name, expr in expressions.items()}
        with_carry = self._with_carry(slice_totals, "sum", _PRECEDING_FRAME)
        sums = {
            name: f"{local_sum} + coalesce(_carry.{name}, 0)"
            for name, local_sum in sums.items()
        }
        return replace(self, frame=assign(with_carry, **sums).drop("_carry"))

    def previous(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add the preceding row's ``columns`` as a struct, null for a group's first row."""
        struct_expr = f"struct({', '.join(columns)})"
        lag_expr = f"lag({struct_expr}) {self._window()}"
        if not self.slices:
            return replace(self, frame=assign(self.frame, **{name: lag_expr}))
        last_value_expr = f"max_by({struct_expr}, struct({', '.join(self.order)}))"
        with_carry = self._with_carry({name: last_value_expr}, "lag")
        frame = assign(with_carry, **{name: f"coalesce({lag_expr}, _carry.{name})"})
        return replace(self, frame=frame.drop("_carry"))

    def with_columns(self, **expressions: str) -> OrderedGroups:
        """Add columns from row-wise SQL expressions."""
        return replace(self, frame=assign(self.frame, **expressions))

    def where(self, condition: str) -> OrderedGroups:
        """Filter the rows for subsequent steps."""
        return replace(self, frame=self.frame.where(condition))

    def result(self) -> DataFrame:
        """Return the DataFrame with the added columns."""
        return self.frame.drop("_slice")

    def _window(self, window_frame: str = "") -> str:
        return over(
            [*self.by, "_slice"] if self.slices else self.by, self.order, window_frame
        )

    def _with_carry(
        self,
        slice_aggregates: dict[str, str],
        window_function: str,
        window_frame: str = "",
    ) -> DataFrame:
        """Add ``_carry`` by applying ``window_function`` to each group's per-slice aggregates."""
        summaries = aggregate(
            self.frame.where("_slice IS NOT NULL"), ["_slice"], **slice_aggregates
        )
        window = over(["_slice.key"], ["_slice.number"], window_frame)
        fields = ", ".join(
            f"'{name}', {window_function}({name}) {window}" for name in slice_aggregates
        )
        carry = summaries.selectExpr("_slice", f"named_struct({fields}) AS _carry")
        joined = lookup_join(self.frame, carry, ["_slice"], "left", self.slices)
        return joined.select(*self.frame.columns, "_carry")


def order_by_slices(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    slice_number: str,
    max_slices: int,
) -> OrderedGroups:
    """Order groups that are already split into at most ``max_slices`` slices, such as file blocks.

    ``slice_number`` must be non-decreasing in each group's sort order, and null for unsplit groups.
    """
    slice_key = f"named_struct('key', {group_key(by)}, 'number', {slice_number})"
    return OrderedGroups(
        assign(frame, _slice=f"IF({slice_number} IS NULL, NULL, {slice_key})"),
        by,
        order,
        max_slices,
    )


def order_groups(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], rows: int | None = None
) -> OrderedGroups:
    """Order each group by ascending ``order`` expressions, which must leave no ties.

    Delegates to ``order_by_ranges`` unless ``rows`` shows that the DataFrame fits in one task.
    """
    if rows is not None and rows <= task_rows(frame.sparkSession):
        return OrderedGroups(frame, by, order)
    return order_by_ranges(frame, by, order, rows)


def order_by_ranges(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], rows: int | None = None
) -> OrderedGroups:
    """Order each group by range-partitioning the DataFrame and checkpointing the result.

    Only a group at a partition boundary can be split, so there are few slices.
    """
    spark = frame.sparkSession
    min_partitions = math.ceil((rows or 0) / task_rows(spark))
    num_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = frame.repartitionByRange(num_partitions, *map(F.expr, [*by, *order]))
    partitioned = materialise(
        assign(partitioned, _range="spark_partition_id()", _group=group_key(by))
    )
    last_groups = aggregate(partitioned, ["_range"], _group="max(_group)")
    boundary_groups = aggregate(last_groups, ["_group"], _is_cut="any(true)")
    flagged = lookup_join(
        partitioned, boundary_groups, ["_group"], "left", num_partitions
    )
    sliced = order_by_slices(
        flagged, by, order, "IF(_is_cut, _range, NULL)", 2 * num_partitions
    )
    return replace(sliced, frame=sliced.frame.drop("_range", "_group", "_is_cut"))
