"""Sums, exact distinct counts and modes in one pass, with incremental updates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from kerbscope.operators.frames import aggregate, assign, group_key, materialise, over
from kerbscope.operators.joins import semi_join_batch


@dataclass(frozen=True)
class AggregationSpec:
    """The aggregates to compute per key. Each mapping is from output column to input.

    Aggregation has two stages. Rows are first counted per key and value, which distributes skewed
    keys across tasks and avoids holding sets of values in memory. These value counts are then
    aggregated per key.

    Attributes:
        keys: The grouping columns.
        sums: Expressions to sum.
        distinct: Columns whose distinct non-null values are counted.
        modes: Columns whose most frequent non-null value is returned, the smallest on ties. Its
            frequency is returned as ``<output>_count``.
    """

    keys: Sequence[str]
    sums: Mapping[str, str] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)
    modes: Mapping[str, str] = field(default_factory=dict)

    def of(self, frame: DataFrame) -> DataFrame:
        """Aggregate ``frame`` to one summary row per key."""
        if not self._facets:
            sums = {name: f"sum({expr})" for name, expr in self.sums.items()}
            return aggregate(frame, self.keys, **sums)
        return self._fold(self._contributions(self.tally(frame), "true"))

    def of_tallies(self, value_counts: DataFrame) -> DataFrame:
        """Compute the summary from a union of any number of ``tally`` results."""
        sums = {name: f"sum({name})" for name in ["_rows", *self.sums]}
        merged = aggregate(value_counts, [*self.keys, "_facet", *self._facets], **sums)
        return self._fold(self._contributions(merged, "true"))

    def of_nested(
        self,
        frame: DataFrame,
        num_levels: int,
        level_keys: Callable[[str, str], Mapping[str, str]],
    ) -> DataFrame:
        """Roll up summaries over ``num_levels`` nested groupings, such as map tiles by zoom level.

        ``frame`` has the finest-grained keys, at level 0. ``level_keys(prefix, level)`` returns
        each grouping key for a level, as an expression over the level 0 keys with that prefix.

        Value counts are not duplicated per level. Instead, each value's rows are sorted so that
        every group is contiguous, and comparing a row with the previous one gives the number of
        levels at which it is first in its group. Distinct counts then become additive, and only
        the finest groups are exploded across levels.
        """

        def key_changed_expr(level: int) -> str:
            current = level_keys("", str(level))
            previous = level_keys("_last_", str(level))
            is_same = " AND ".join(
                f"({current[key]}) <=> ({previous[key]})" for key in self.keys
            )
            return f"int(NOT ({is_same}))"

        coarse_to_fine = [
            list(level_keys("", str(level)).values())
            for level in reversed(range(num_levels))
        ]
        partition_keys = [*self._facets, "_facet", "_outer"]
        window = over(
            partition_keys, [key for group in coarse_to_fine for key in group]
        )
        value_counts = assign(
            assign(self.tally(frame), _outer=group_key(coarse_to_fine[0])).repartition(
                *partition_keys
            ),
            _is_first=f"lag(false, 1, true) {window}",
            **{f"_last_{key}": f"lag({key}) {window}" for key in self.keys},
        )
        new_levels = f"IF(_is_first, {num_levels}, {' + '.join(map(key_changed_expr, range(num_levels)))})"

        mode_columns = [
            f"_of_{column}" for column in dict.fromkeys(self.modes.values())
        ]
        sums = {name: f"sum({name})" for name in ["_rows", *self.sums]}
        base_level = aggregate(
            assign(value_counts, _new_levels=new_levels),
            [*self.keys, *mode_columns, "_new_levels"],
            **sums,
            **{name: f"count(_of_{column})" for name, column in self.distinct.items()},
        )
        exploded = assign(base_level, _level=f"explode(sequence(0, {num_levels - 1}))")
        rolled_up = aggregate(
            assign(exploded, **level_keys("", "_level")),
            [*self.keys, *mode_columns],
            **sums,
            **{
                name: f"sum(IF(_level < _new_levels, {name}, 0))"
                for name in self.distinct
            },
        )
        additive_spec = replace(self, sums={**self.sums, **self.distinct}, distinct={})
        return additive_spec._fold(additive_spec._contributions(rolled_up, "true"))

    def updated(
        self, current: DataFrame, history: DataFrame, added: DataFrame
    ) -> DataFrame:
        """Incrementally update ``current``, the summary of ``history``, with the ``added`` rows.

        ``current`` only needs the keys present in ``added``. History is scanned once, and only
        values that also occur in the added rows are re-aggregated: a value can only be the mode
        now if it already was or its count has just increased.
        """
        if not self._facets:
            return self._fold(
                self.of(added).unionByName(current.select(*self.keys, *self.sums))
            )
        history_counts = assign(self._spread(history), _rows="1L")
        return self.updated_from_tallies(current, history_counts, self.tally(added))

    def updated_from_tallies(
        self, current: DataFrame, history_counts: DataFrame, new_counts: DataFrame
    ) -> DataFrame:
        """Like ``updated``, but from any number of ``tally`` results for history and added rows."""
        count_keys = [*self.keys, "_facet", *self._facets]
        new_counts = materialise(new_counts)
        history_counts = semi_join_batch(
            history_counts.select(*count_keys, "_rows"), new_counts, count_keys
        )
        merged = aggregate(
            new_counts.unionByName(
                assign(history_counts, _seen="true"), allowMissingColumns=True
            ),
            count_keys,
            _rows="sum(_rows)",
            _is_new="count(_seen) = 0",
            **{name: f"sum({name})" for name in self.sums},
        )
        updates = self._contributions(merged, "_is_new")
        return self._fold(updates.unionByName(current.select(*updates.columns)))

    def tally(self, frame: DataFrame) -> DataFrame:
        """Count rows per key and value. Persist the result so updates need not read raw rows."""
        sums = {name: f"sum({name})" for name in self.sums}
        keys = [*self.keys, "_facet", *self._facets]
        return aggregate(self._spread(frame), keys, _rows="count(*)", **sums)

    @property
    def _facets(self) -> dict[str, str]:
        """The distinct and mode columns by alias, since one may also be a grouping key."""
        counted_columns = dict.fromkeys([*self.distinct.values(), *self.modes.values()])
        return {f"_of_{column}": column for column in counted_columns}

    def _spread(self, frame: DataFrame) -> DataFrame:
        """Explode each row into one row per counted column. Only the first carries the sums."""
        facet_indices = ", ".join(map(str, range(len(self._facets))))
        return frame.selectExpr(
            "*", f"explode(array({facet_indices})) AS _facet"
        ).selectExpr(
            *self.keys,
            "_facet",
            *(
                f"IF(_facet = {index}, {column}, NULL) AS {name}"
                for index, (name, column) in enumerate(self._facets.items())
            ),
            *(
                f"IF(_facet = 0, {expr}, NULL) AS {name}"
                for name, expr in self.sums.items()
            ),
        )

    def _contributions(self, value_counts: DataFrame, is_new: str) -> DataFrame:
        """Convert each value count to a partial aggregate with the final summary's columns."""
        columns = [*self.keys, *self.sums]
        for name, column in self.distinct.items():
            columns.append(
                f"CAST({is_new} AND _of_{column} IS NOT NULL AS BIGINT) AS {name}"
            )
        for name, column in self.modes.items():
            columns.append(f"_of_{column} AS {name}")
            columns.append(f"IF(_of_{column} IS NULL, 0, _rows) AS {name}_count")
        return value_counts.selectExpr(*columns)

    def _fold(self, partials: DataFrame) -> DataFrame:
        totals = {name: f"sum({name})" for name in [*self.sums, *self.distinct]}
        totals |= {f"{name}_count": f"max({name}_count)" for name in self.modes}
        modes = {
            name: f"min_by({name}, struct(-{name}_count, {name}))"
            for name in self.modes
        }
        if modes:
            # Selecting a mode forces a sort aggregate, so reduce rows with a hash aggregate first.
            partials = aggregate(partials, [*self.keys, *self.modes], **totals)
        return aggregate(partials, self.keys, **totals, **modes)
