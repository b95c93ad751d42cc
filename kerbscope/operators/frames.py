"""DataFrame helpers: projections, aggregates, scalar subqueries and checkpoints with row counts."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbscope.session import shared_folder, task_rows

_CHECKPOINT_ROW_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_SMALL_TABLE_ROWS = 20_000


def materialise(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, recording its row count in the same pass.

    An already materialised DataFrame is returned unchanged, so operators can safely call this on
    any input that they read more than once.
    """
    if frame in _CHECKPOINT_ROW_COUNTS:
        return frame
    shared_folder(frame.sparkSession)
    metric_exprs = map(F.expr, ["count(*)", "max(spark_partition_id())"])
    observed = frame.observe("checkpoint", *metric_exprs)
    checkpointed = observed.checkpoint()
    # An Observation object would leave the session unserialisable in Spark 4.1, which breaks MLlib.
    metrics_option = observed._jdf.queryExecution().observedMetrics().get("checkpoint")
    metrics = metrics_option.get() if metrics_option.isDefined() else None
    rows, is_single_partition = (
        (metrics.getLong(0), metrics.get(1) == 0)
        if metrics
        else (checkpointed.count(), False)
    )
    if is_single_partition and rows <= min(
        _SMALL_TABLE_ROWS, task_rows(frame.sparkSession)
    ):
        # This moves no data. It tells the planner that grouping these few rows needs no shuffle.
        checkpointed = checkpointed.coalesce(1)
    _CHECKPOINT_ROW_COUNTS[checkpointed] = rows
    return checkpointed


def row_count(frame: DataFrame) -> int:
    """Return the row count, using the cached value for a DataFrame from ``materialise``."""
    cached_count = _CHECKPOINT_ROW_COUNTS.get(frame)
    return frame.count() if cached_count is None else cached_count


def assign(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing ones."""
    return frame.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(
    frame: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates. With no keys, return one row."""
    agg_columns = [F.expr(f"{expr} AS `{name}`") for name, expr in aggregates.items()]
    return frame.groupBy(*keys).agg(*agg_columns)


def over(by: Sequence[str], order: Sequence[str] = (), window_frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    order_clause = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_clause} {order_clause} {window_frame})"


def group_key(by: Sequence[str]) -> str:
    """Build a single null-safe join key from the ``by`` columns, or a constant if there are none."""
    return f"struct({', '.join(by)})" if by else "true"


def first_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int = 1,
    rank_column: str = "",
) -> DataFrame:
    """Return the first ``count`` rows per key, with their row number in ``rank_column`` if given.

    Null keys compare equal. Spark applies the limit in every input partition before the
    shuffle, so even a heavily skewed key shuffles only a few rows per partition.
    """
    column = rank_column or "_place"
    ranked = frame.selectExpr("*", f"row_number() {over(keys, order)} AS {column}")
    return ranked.where(f"{column} <= {count}").drop("_place")


def top_rows(frame: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ascending ``order`` expressions, without a full sort."""
    return frame.orderBy(*map(F.expr, order)).limit(count)


def with_scalars(frame: DataFrame, *scalar_frames: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row, as scalar subqueries.

    A single-row DataFrame with subqueries of its own is materialised first, since Spark 4.1 fails
    to generate code for deeply nested subqueries.
    """
    subqueries = {
        f"_scalars_{index}": _materialise_if_has_subqueries(scalar_frame)
        .selectExpr("struct(*)")
        .scalar()
        for index, scalar_frame in enumerate(scalar_frames)
    }
    return (
        frame.withColumns(subqueries)
        .select("*", *(f"{name}.*" for name in subqueries))
        .drop(*subqueries)
    )


def _materialise_if_has_subqueries(frame: DataFrame) -> DataFrame:
    has_no_subqueries = frame._jdf.queryExecution().analyzed().subqueriesAll().isEmpty()
    return frame if has_no_subqueries else materialise(frame)
