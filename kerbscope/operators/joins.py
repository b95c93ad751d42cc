"""Skew-resistant joins and deduplication."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbscope.operators.frames import (
    aggregate,
    assign,
    first_per_key,
    group_key,
    materialise,
    over,
    row_count,
    top_rows,
    with_scalars,
)
from kerbscope.session import broadcast_rows, task_rows

_BLOOM_FILTER_WORDS = 1 << 20
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"(?m)^[ :+-]*(?:Join|Aggregate|Deduplicate|Window|\w+InArrow) "
)


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if ``rows``, an upper bound on the row count, is within the limit."""
    return F.broadcast(frame) if rows <= broadcast_rows(frame.sparkSession) else frame


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows: int | None = None,
    weight: int = 1,
) -> DataFrame:
    """Join ``facts`` to a lookup table with unique keys, using an inner, left, semi or anti join.

    A lookup within the broadcast limit is broadcast. Otherwise, skewed keys are broadcast-joined
    to just their own lookup rows, and the remaining keys use a shuffle join. If ``rows`` is
    omitted, the lookup is checkpointed to count it. Each lookup row counts as ``weight`` narrow
    rows towards the limit.
    """
    spark, keys = facts.sparkSession, list(keys)
    broadcast_limit = broadcast_rows(spark) // weight
    if rows is None:
        lookup = materialise(lookup)
        rows = row_count(lookup)
    if rows <= broadcast_limit:
        return facts.join(F.broadcast(lookup), keys, how)

    # The facts are read up to three times, so checkpoint them unless they are a plain scan.
    facts = materialise(facts) if _is_expensive_to_recompute(facts) else facts
    skewed_counts = aggregate(facts, keys, _rows="count(*)").where(
        f"_rows > {task_rows(spark)}"
    )
    most_skewed = top_rows(skewed_counts, ["-_rows"], broadcast_limit)
    skewed_keys = materialise(most_skewed.selectExpr(f"{group_key(keys)} AS _crowded"))
    if row_count(skewed_keys) == 0:
        return facts.join(lookup, keys, how)

    def filter_by_skew(frame: DataFrame, join_type: str) -> DataFrame:
        keyed = assign(frame, _crowded=group_key(keys))
        return keyed.join(F.broadcast(skewed_keys), "_crowded", join_type).drop(
            "_crowded"
        )

    skewed_joined = filter_by_skew(facts, "semi").join(
        F.broadcast(filter_by_skew(lookup, "semi")), keys, how
    )
    return skewed_joined.unionByName(
        filter_by_skew(facts, "anti").join(lookup, keys, how)
    )


def bloom_semi_join(
    facts: DataFrame, build_side: DataFrame, key_hash: str
) -> DataFrame:
    """Keep the facts whose 64-bit ``key_hash`` may be in ``build_side``, without shuffling them.

    This is a blocked Bloom filter: each key sets four bits in one of a fixed number of words, so
    the broadcast size is bounded. The false positive rate is about 5% at ten million keys.
    """
    return _bloom_join(facts, build_side, key_hash, "semi")


def bloom_anti_join(
    facts: DataFrame, build_side: DataFrame, key_hash: str
) -> DataFrame:
    """Keep the facts that ``bloom_semi_join`` would drop, without shuffling them."""
    return _bloom_join(facts, build_side, key_hash, "anti")


def _bloom_join(
    facts: DataFrame, build_side: DataFrame, key_hash: str, how: str
) -> DataFrame:
    word_index = f"shiftright({key_hash}, 24) & {_BLOOM_FILTER_WORDS - 1}"
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12, 18)
    )
    bit_mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_filter = aggregate(
        assign(build_side, _word=word_index), ["_word"], _bits=f"bit_or({bit_mask})"
    )
    join_condition = F.expr(f"({word_index}) = _word AND (({bit_mask}) & ~_bits) = 0")
    return facts.join(F.broadcast(bloom_filter), join_condition, how)


class DuplicateSplit(NamedTuple):
    """Rows split into those with a unique key (``single``) and possible duplicates (``doubtful``)."""

    single: DataFrame
    doubtful: DataFrame

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> DuplicateSplit:
        """Apply ``step`` to both parts. It must be row-wise and introduce no duplicate keys."""
        return DuplicateSplit(step(self.single), step(self.doubtful))


def split_duplicate_candidates(
    frame: DataFrame | DuplicateSplit, keys: Sequence[str]
) -> DuplicateSplit:
    """Separate possible duplicates from unique rows in one key scan. Null keys compare equal.

    An existing ``DuplicateSplit`` is returned unchanged, so that several steps can share the scan.
    """
    if isinstance(frame, DuplicateSplit):
        return frame
    frame = materialise(frame) if _is_expensive_to_recompute(frame) else frame
    hashed = assign(frame, _hash=f"xxhash64({', '.join(keys)})")
    duplicate_hashes = materialise(
        aggregate(hashed, ["_hash"], _rows="count(*)").where("_rows > 1")
    )
    return DuplicateSplit(
        bloom_anti_join(hashed, duplicate_hashes, "_hash").drop("_hash"),
        bloom_semi_join(hashed, duplicate_hashes, "_hash").drop("_hash"),
    )


def deduplicate_wide_rows(
    frame: DataFrame | DuplicateSplit, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``first_per_key``, but shuffle full rows only for possible duplicates.

    The keys are read once and the rows twice, so ``frame`` should be a stored table or an
    existing ``DuplicateSplit``.
    """
    unique_rows, candidates = split_duplicate_candidates(frame, keys)
    return unique_rows.unionByName(first_per_key(candidates, keys, order))


def deduplicate_by_projection(
    frame: DataFrame, projection: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate wide rows like ``first_per_key``, using a ``projection`` of ``keys`` and ``order``.

    The lowest sort key of each duplicate key is broadcast, so ``frame`` is read once and not
    shuffled. If there are too many duplicate keys, or two rows of a key tie for first, ``frame``
    is read twice and only possible duplicates are shuffled.
    """
    key, sort_key = group_key(keys), group_key(order)
    top_two = first_per_key(projection.select(*keys, *order), keys, order, 2)
    key_stats = aggregate(
        top_two,
        keys,
        _n="count(*)",
        _first=f"min({sort_key})",
        _next=f"max({sort_key})",
    )
    duplicate_keys = materialise(key_stats.where("_n > 1"))
    can_broadcast = row_count(duplicate_keys) * len(keys) <= broadcast_rows(
        frame.sparkSession
    )
    if not (can_broadcast and duplicate_keys.where("_first = _next").isEmpty()):
        return _deduplicate_candidates(
            frame, duplicate_keys, f"xxhash64({', '.join(keys)})", keys, order
        )
    min_sort_keys = F.broadcast(duplicate_keys.selectExpr(f"{key} AS _key", "_first"))
    return frame.join(
        min_sort_keys, F.expr(f"{key} = _key AND {sort_key} != _first"), "anti"
    )


def _deduplicate_candidates(
    frame: DataFrame,
    duplicate_keys: DataFrame,
    key_hash: str,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    deduplicated = first_per_key(
        bloom_semi_join(frame, duplicate_keys, key_hash), keys, order
    )
    return bloom_anti_join(frame, duplicate_keys, key_hash).unionByName(deduplicated)


def join_by_group(
    frame: DataFrame, per_group: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join a DataFrame with one row per group. Null keys compare equal."""
    if not by:
        return with_scalars(frame, per_group)
    lookup = assign(per_group, _group=group_key(by)).drop(*by)
    keyed = assign(frame, _group=group_key(by))
    return lookup_join(keyed, lookup, ["_group"], "left").drop("_group")


def with_group_aggregates(
    frame: DataFrame, by: Sequence[str], rows: int, /, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row. ``rows`` is an upper bound on the group size.

    Uses a window if a group of that size fits in one task, and a join otherwise.
    """
    if rows <= task_rows(frame.sparkSession):
        return assign(
            frame, **{name: f"{expr} {over(by)}" for name, expr in aggregates.items()}
        )
    frame = materialise(frame)
    return join_by_group(frame, aggregate(frame, by, **aggregates), by)


def semi_join_batch(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``history`` whose key is in ``batch``. Null keys compare equal.

    ``history`` is scanned once and not shuffled. If the batch exceeds the broadcast limit, only
    the rows that pass ``bloom_semi_join`` are shuffled.
    """
    batch_keys = batch.selectExpr(f"{group_key(keys)} AS _key")
    keyed = assign(history, _key=group_key(keys))
    rows = row_count(batch)
    if rows > broadcast_rows(batch.sparkSession):
        key_hash = f"xxhash64(CAST(_key AS {dict(keyed.dtypes)['_key']}))"
        keyed = bloom_semi_join(keyed, batch_keys, key_hash)
        batch_keys = batch_keys.distinct()
    return lookup_join(keyed, batch_keys, ["_key"], "semi", rows).drop("_key")


def anti_join_batch(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``history`` rows that ``semi_join_batch`` would drop, with equally few shuffled."""
    batch_keys = batch.selectExpr(f"{group_key(keys)} AS _key")
    keyed = assign(history, _key=group_key(keys))
    rows = row_count(batch)
    if rows <= broadcast_rows(batch.sparkSession):
        return lookup_join(keyed, batch_keys, ["_key"], "anti", rows).select(
            *history.columns
        )
    key_hash = f"xxhash64(CAST(_key AS {dict(keyed.dtypes)['_key']}))"
    candidates = bloom_semi_join(keyed, batch_keys, key_hash)
    false_positives = lookup_join(
        candidates, batch_keys.distinct(), ["_key"], "anti", rows
    )
    return (
        bloom_anti_join(keyed, batch_keys, key_hash)
        .unionByName(false_positives)
        .drop("_key")
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``, a large table with unique keys.

    Null keys compare equal.
    """
    batch = materialise(batch)
    existing_keys = semi_join_batch(history.select(*keys), batch, keys)
    existing_keys = broadcast_if_small(
        existing_keys.selectExpr(f"{group_key(keys)} AS _key"), row_count(batch)
    )
    return (
        assign(batch, _key=group_key(keys))
        .join(existing_keys, "_key", "anti")
        .drop("_key")
    )


def _is_expensive_to_recompute(frame: DataFrame) -> bool:
    """Return whether the plan has a join, aggregate, deduplication, window or Arrow operator."""
    return bool(
        _EXPENSIVE_OPERATOR_PATTERN.search(
            frame._jdf.queryExecution().analyzed().toString()
        )
    )
