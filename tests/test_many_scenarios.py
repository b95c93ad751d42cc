"""Test that what-if map layers are partitioned according to their total marker count."""

from __future__ import annotations

from collections import Counter

from kerbscope.dashboard.map_layers import build_what_if_layers
from kerbscope.session import TASK_ROWS_KEY, session_conf
from tests.helpers import collect_sorted_rows


def test_partition_size_stays_bounded_with_many_scenarios(spark):
    ranked_df = spark.range(1, 13).selectExpr(
        *(
            f"id AS {name}"
            for name in ("cluster_id", "rank", "point_count", "distinct_days")
        ),
        *(f"1 / id AS {name}" for name in ("impact_score", "betweenness_centrality")),
        "13D AS centroid_lat",
        "77.5D AS centroid_lon",
    )
    selections_df = spark.range(400).selectExpr(
        "id AS scenario_id", "int(id % 10 + 1) AS list_position"
    )
    with session_conf(spark, {TASK_ROWS_KEY: "400"}):
        layers_df = build_what_if_layers(ranked_df, selections_df, markers=10)
        actual = collect_sorted_rows(
            layers_df.selectExpr("scenario_id", "rank", "spark_partition_id() AS task")
        )
    assert [row[:2] for row in actual] == [
        (scenario_id, rank)
        for scenario_id in range(400)
        for rank in range(1, 12)
        if rank != scenario_id % 10 + 1
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 2 * 400
