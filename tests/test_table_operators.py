"""Test joins, ordering, medians and aggregations against plain Python on data with a skewed key."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest

from kerbscope.operators.frames import (
    first_per_key,
    materialise,
    row_count,
    with_scalars,
)
from kerbscope.operators.joins import (
    lookup_join,
    semi_join_batch,
    anti_join_history,
    with_group_aggregates,
)
from kerbscope.operators.ordering import order_groups
from kerbscope.operators.statistics import exact_medians, min_max_normalise
from kerbscope.operators.summaries import AggregationSpec
from tests.helpers import assert_rows_equal, collect_sorted_rows, table

SKEWED_KEYS = ["crowded"] * 6 + [None, None, "a", "b", "z"]
SCHEMA = "n int, key string, value int"


def generate_skewed_rows(count=150, seed=1):
    rng = random.Random(seed)
    return [
        (n, rng.choice(SKEWED_KEYS), rng.choice([None, *range(-3, 9)]))
        for n in range(count)
    ]


def group_by_key(rows):
    return {
        key: [row for row in rows if row[1] == key] for key in {row[1] for row in rows}
    }


def test_materialise_exposes_row_count_and_is_idempotent(spark):
    for size in (0, 7):
        checkpointed_df = materialise(
            spark.range(size).groupBy("id").count().orderBy("id")
        )
        assert row_count(checkpointed_df) == size
        assert materialise(checkpointed_df) is checkpointed_df


def test_first_per_key_treats_nulls_as_one_key(spark):
    rows = generate_skewed_rows()
    expected = sorted(group[0] for group in group_by_key(rows).values())
    assert (
        collect_sorted_rows(first_per_key(table(spark, SCHEMA, rows), ["key"], ["n"]))
        == expected
    )


def test_with_scalars_adds_columns_without_cross_join(spark):
    df = spark.range(3)
    result_df = with_scalars(df, df.selectExpr("max(id) AS top", "count(*) AS size"))
    assert collect_sorted_rows(result_df) == [(0, 2, 3), (1, 2, 3), (2, 2, 3)]
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    facts_df = table(spark, SCHEMA, generate_skewed_rows())
    lookup_df = table(
        spark,
        "key string, name string",
        [(key, key * 2) for key in ("crowded", "a", "c", "d")],
    )
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_batch_and_history_joins_are_null_safe(spark, either_plan):
    history_df = table(spark, "key string", [("a",), (None,), ("b",)])
    batch_df = table(spark, "key string", [("a",), (None,), ("c",), ("a",)])
    assert collect_sorted_rows(semi_join_batch(history_df, batch_df, ["key"])) == [
        (None,),
        ("a",),
    ]
    assert collect_sorted_rows(anti_join_history(batch_df, history_df, ["key"])) == [
        ("c",)
    ]


def test_group_aggregates_are_added_to_every_row(spark, either_plan):
    rows = generate_skewed_rows()
    sizes = Counter(key for _, key, _ in rows)
    result_df = with_group_aggregates(
        table(spark, SCHEMA, rows), ["key"], len(rows), size="count(*)"
    )
    assert collect_sorted_rows(result_df, "n", "size") == [
        (n, sizes[key]) for n, key, _ in rows
    ]


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("rows", [150, None], ids=["window", "sliced"])
def test_order_groups_computes_row_number_running_sum_and_lag_across_slices(
    spark, by, rows
):
    input_rows = generate_skewed_rows()
    expected = []
    for group in group_by_key(input_rows).values() if by else [input_rows]:
        running_sums = accumulate(value or 0 for _, _, value in group)
        lagged_rows = [(None, None, None), *group]
        expected += [
            (row[0], row_number, total, prev_row[0], prev_row[2])
            for row_number, (row, total, prev_row) in enumerate(
                zip(group, running_sums, lagged_rows), start=1
            )
        ]
    result_df = (
        order_groups(table(spark, SCHEMA, input_rows), by, ["n"], rows)
        .numbered("place")
        .running_sums(total="coalesce(value, 0)")
        .previous("before", ["n", "value"])
        .result()
    )
    actual_df = result_df.selectExpr(
        "n", "place", "total", "before.n AS earlier", "before.value"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_skewed_group_is_split_into_multiple_slices(spark):
    sliced_df = order_groups(
        table(spark, SCHEMA, generate_skewed_rows(800)), ["key"], ["n"]
    ).frame
    sizes = collect_sorted_rows(
        sliced_df.where("key = 'crowded'").groupBy("_slice.number").count(), "count"
    )
    assert len(sizes) >= 4 and max(sizes)[0] <= 200


def test_medians_are_exact(spark, either_plan):
    rng = random.Random(2)
    groups = {
        "even": [-1.0, 2.0, 3.0, 10.0],
        "single": [7.5],
        "far apart": [-1e300, 1e-300],
        "ties": [4.0] * 30 + [5.0] * 30,
        "one bin": [1000 + rng.random() for _ in range(60)],
        None: [rng.lognormvariate(0, 3) - 2 for _ in range(101)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = table(spark, "key string, value double", [*rows, ("only null", None)])
    actual = dict(collect_sorted_rows(exact_medians(df, ["key"], "value", "median")))
    assert actual == {key: statistics.median(values) for key, values in groups.items()}


def test_median_of_empty_input_is_null(spark):
    empty_df = table(spark, "value double", [])
    assert collect_sorted_rows(exact_medians(empty_df, (), "value", "median")) == [
        (None,)
    ]


def test_min_max_normalise_treats_missing_as_zero_and_zeroes_near_constant_groups(
    spark, either_plan
):
    rows = [
        ("a", None),
        ("a", "5"),
        ("a", "10"),
        ("a", "NaN"),
        ("b", "1000000"),
        ("b", "1000001"),
    ]
    df = table(spark, "key string, value string", rows)
    normalised_df = min_max_normalise(df, {"norm": "value"}, ["key"], rows=100)
    assert_rows_equal(
        collect_sorted_rows(normalised_df, "key", "norm"),
        [("a", 0), ("a", 0), ("a", 0.5), ("a", 1), ("b", 0), ("b", 0)],
    )


SUMMARY = AggregationSpec(
    ["key"], sums={"size": "1"}, distinct={"kinds": "value"}, modes={"usual": "value"}
)


def expected_summary(rows):
    for key, group in group_by_key(rows).items():
        counts = Counter(value for _, _, value in group if value is not None)
        mode = min(counts, key=lambda value: (-counts[value], value), default=None)
        yield key, len(group), len(counts), mode


def test_aggregation_counts_exactly_and_breaks_mode_ties_by_smallest_value(spark):
    rows = [
        *generate_skewed_rows(),
        (200, "only null", None),
        (201, "tie", 5),
        (202, "tie", 2),
    ]
    actual = collect_sorted_rows(
        SUMMARY.of(table(spark, SCHEMA, rows)), "key", "size", "kinds", "usual"
    )
    assert set(actual) == set(expected_summary(rows))


def test_incremental_aggregation_matches_full_recompute(spark, either_plan):
    history_rows = generate_skewed_rows()
    batch_rows = [*generate_skewed_rows(60, seed=3), (0, "new key", 1)]
    history_df = table(spark, SCHEMA, history_rows)
    batch_df = table(spark, SCHEMA, batch_rows)
    updated_df = SUMMARY.updated(SUMMARY.of(history_df), history_df, batch_df)
    assert set(collect_sorted_rows(updated_df, "key", "size", "kinds", "usual")) == set(
        expected_summary(history_rows + batch_rows)
    )
