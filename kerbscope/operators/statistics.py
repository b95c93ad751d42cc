"""Exact medians that avoid collecting large groups in one task, min-max scaling and subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from kerbscope.functions.literals import text
from kerbscope.functions.numbers import min_max_scale, number_or_zero
from kerbscope.operators.frames import (
    aggregate,
    assign,
    group_key,
    materialise,
    over,
    row_count,
)
from kerbscope.operators.joins import join_by_group, lookup_join, with_group_aggregates
from kerbscope.operators.ordering import order_groups
from kerbscope.session import task_rows


def median_bin(value: str) -> str:
    """Map ``value`` to an order-preserving bin about 1% wide. All doubles span < 150,000 bins."""
    # Give null its own bin, or a join on the bin would recompute the value just to filter nulls.
    scaled = f"signum({value}) * least(log1p(abs({value})), 710) * 100"
    return f"coalesce(CAST(floor({scaled}) AS INT), 999999)"


def exact_medians(
    frame: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the median of ``value`` per group, averaging the middle two for an even count.

    The first scan builds a histogram to find the bins containing the median. The second sorts
    only the distinct values in those bins. Nulls are ignored and all-null groups are omitted,
    except that an empty ``by`` always returns one row.
    """
    values = frame.selectExpr(
        f"{group_key(by)} AS _key", f"CAST({value} AS DOUBLE) AS _value"
    )
    values = assign(values, _bin=median_bin("_value"))
    histogram = aggregate(values, ["_key", "_bin"], _in_bin="count(_value)")
    median_bins = assign(
        histogram.where("_in_bin > 0"),
        _below=f"sum(_in_bin) {over(['_key'], ['_bin'])} - _in_bin",
        _total=f"sum(_in_bin) {over(['_key'])}",
    ).where(_contains_median("_below", "_in_bin"))

    candidates = lookup_join(values, median_bins, ["_key", "_bin"])
    counts = aggregate(
        candidates, ["_key", "_bin", "_below", "_total", "_value"], _n="count(*)"
    )
    counts = materialise(counts)
    ordered = order_groups(counts, ["_key", "_bin"], ["_value"], row_count(counts))
    ordered = ordered.running_sums(_through="_n").result()
    median_rows = ordered.where(_contains_median("(_below + _through - _n)", "_n"))
    median_rows = median_rows.selectExpr(*(f"_key.{column}" for column in by), "_value")
    return aggregate(median_rows, by, **{name: "(min(_value) + max(_value)) / 2"})


def median_from_counts(
    value_counts: DataFrame, value: str, count: str, name: str
) -> DataFrame:
    """Return the exact median as one row, from a persisted table of ``count`` per ``value``."""
    rows = row_count(value_counts)
    counts = value_counts.selectExpr(f"{value} AS _value", f"{count} AS _n").dropna()
    ordered = (
        order_groups(counts, [], ["_value"], rows).running_sums(_through="_n").result()
    )
    ordered = with_group_aggregates(ordered, [], rows, _total="sum(_n)")
    median_rows = ordered.where(_contains_median("(_through - _n)", "_n"))
    return aggregate(median_rows, **{name: "(min(_value) + max(_value)) / 2"})


def _contains_median(offset: str, size: str) -> str:
    """Build a predicate for whether ``size`` sorted values at ``offset`` include a middle value."""
    return f"2 * {offset} <= _total AND 2 * ({offset} + {size}) >= _total"


def with_median(
    frame: DataFrame, by: Sequence[str], value: str, name: str, rows: int
) -> DataFrame:
    """Add the exact median of each row's group."""
    if rows <= task_rows(frame.sparkSession):
        return assign(frame, **{name: f"median({value}) {over(by)}"})
    frame = materialise(frame)
    return join_by_group(frame, exact_medians(frame, by, value, name), by)


def min_max_normalise(
    frame: DataFrame, columns: Mapping[str, str], by: Sequence[str], rows: int
) -> DataFrame:
    """Add ``columns`` (output name to source column) scaled to 0..1 within each group.

    Nulls and non-numeric values are treated as 0, and a near-constant column scales to all zeros.
    """
    numeric_exprs = {name: number_or_zero(source) for name, source in columns.items()}
    bounds = {
        f"_{agg}_{name}": f"{agg}({expr})"
        for name, expr in numeric_exprs.items()
        for agg in ("min", "max")
    }
    scaled = {
        name: min_max_scale(expr, f"_min_{name}", f"_max_{name}")
        for name, expr in numeric_exprs.items()
    }
    return assign(with_group_aggregates(frame, by, rows, **bounds), **scaled).drop(
        *bounds
    )


def aggregate_grouping_sets(
    frame: DataFrame, levels: Mapping[str, Sequence[str]], /, **aggregates: str
) -> DataFrame:
    """Aggregate over several grouping sets, labelled by ``level``; unused keys are null.

    Each level scans ``frame``, so pass pre-aggregated data rather than raw rows.
    """
    level_frames = (
        assign(aggregate(frame, keys, **aggregates), level=text(level))
        for level, keys in levels.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_frames
    )
