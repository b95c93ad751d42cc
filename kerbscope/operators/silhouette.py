"""Exact Euclidean silhouette scores (Rousseeuw, 1987) without a cross join of all points.

A point's mean distance to a cluster is at least its distance ``d`` to the centroid, and at most
``sqrt(d^2 + variance)``. The nearest other centroid therefore gives an upper bound on the distance
to the nearest other cluster, and clusters beyond that bound are pruned. Pairwise distances are
summed within each task, between blocks of bounded size, and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.nearest import nearest_neighbours, within_reach
from kerbscope.session import parallelism, task_rows

_BLOCK_ROWS = 1000

_SILHOUETTE_EXPR = "IF(other IS NULL, NULL, coalesce(try_divide(other - own, greatest(own, other)), 0D))"


def silhouette_scores(points: DataFrame) -> DataFrame:
    """Return ``node``, ``cluster_id`` and ``silhouette`` for each point.

    ``points`` must have ``node``, ``cluster_id``, ``x`` and ``y``. A point in a singleton cluster
    scores 0. If there is only one cluster, the score is null.
    """
    mean_distances = _mean_cluster_distances(materialise(points))
    return mean_distances.selectExpr(
        "node", "cluster_id", f"{_SILHOUETTE_EXPR} AS silhouette"
    )


def _mean_cluster_distances(points: DataFrame) -> DataFrame:
    """Return each point's mean distance to its ``own`` cluster and to the nearest ``other``."""
    spark = points.sparkSession
    clusters = materialise(
        aggregate(
            points,
            ["cluster_id"],
            members="count(*)",
            blocks=f"int(ceil(count(*) / {min(_BLOCK_ROWS, task_rows(spark))}))",
            dst_at="array(avg(x), avg(y))",
            variance="var_pop(x) + var_pop(y)",
        )
    )
    row_counts = (row_count(points), row_count(clusters))
    blocked = lookup_join(
        points,
        clusters.select("cluster_id", "blocks"),
        ["cluster_id"],
        rows=row_counts[1],
    )
    blocked = blocked.selectExpr(
        "node AS src",
        "cluster_id",
        "pmod(hash(node), blocks) AS block",
        "array(x, y) AS src_at",
    )

    candidates = _candidate_clusters(
        blocked, clusters.withColumnRenamed("cluster_id", "dst"), row_counts
    )
    src_blocks = aggregate(
        candidates,
        ["cluster_id", "block", "dst", "members", "blocks"],
        visitors="collect_list(struct(src AS node, src_at[0] AS x, src_at[1] AS y))",
    )
    src_blocks = assign(src_blocks, dst_block="explode(sequence(0, blocks - 1))")
    dst_blocks = aggregate(
        blocked.selectExpr("cluster_id AS dst", "block AS dst_block", "src_at"),
        ["dst", "dst_block"],
        hosts="collect_list(struct(src_at[0] AS x, src_at[1] AS y))",
    )
    repartitioned = src_blocks.repartition(
        parallelism(spark), "cluster_id", "block", "dst", "dst_block"
    )
    block_pairs = lookup_join(
        repartitioned, dst_blocks, ["dst", "dst_block"], rows=row_counts[0]
    )
    totals = block_pairs.mapInArrow(
        _sum_distances,
        "node long, cluster_id long, dst long, members long, total double",
    )

    per_cluster = aggregate(
        totals, ["node", "cluster_id", "dst", "members"], total="sum(total)"
    )
    return aggregate(
        per_cluster,
        ["node", "cluster_id"],
        own="max(try_divide(total, members - 1)) FILTER (WHERE dst = cluster_id)",
        other="min(total / members) FILTER (WHERE dst != cluster_id)",
    )


def _candidate_clusters(
    points: DataFrame, clusters: DataFrame, row_counts: tuple[int, int]
) -> DataFrame:
    """Pair each point with its own cluster and each candidate for its nearest other cluster."""
    nearest = nearest_neighbours(
        points, clusters.select("dst", "dst_at", "variance"), 2, (), row_counts
    )
    upper_bound = (
        "IF(near.dst = cluster_id, NULL, hypot(near.distance, sqrt(near.variance)))"
    )
    bounds = f"transform(neighbours, near -> {upper_bound})"
    bounded = assign(nearest, reach=f"coalesce(array_min({bounds}), 0D) + 1e-9").drop(
        "neighbours"
    )
    other_clusters = within_reach(
        bounded, clusters.select("dst", "dst_at"), (), row_counts
    )
    other_clusters = other_clusters.where("dst != cluster_id").select(
        *points.columns, "dst"
    )
    candidates = other_clusters.unionByName(assign(points, dst="cluster_id"))
    return lookup_join(
        candidates,
        clusters.select("dst", "members", "blocks"),
        ["dst"],
        rows=row_counts[1],
    )


def _sum_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block pair, sum the distances from each point in ``visitors`` to all ``hosts``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        block_pairs = zip(
            _to_complex_points(batch["visitors"]), _to_complex_points(batch["hosts"])
        )
        totals = [np.abs(src[:, None] - dst).sum(axis=1) for src, dst in block_pairs]
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["visitors"].value_lengths()
        )
        columns = {"node": batch["visitors"].flatten().field("node").cast(pa.int64())}
        for name in ("cluster_id", "dst", "members"):
            columns[name] = batch[name].take(row_indices).cast(pa.int64())
        yield pa.record_batch({**columns, "total": np.concatenate(totals)})


def _to_complex_points(point_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of points to complex numbers, so ``abs(a - b)`` gives their distance."""
    points = point_lists.flatten()
    coords = points.field("x").to_numpy() + 1j * points.field("y").to_numpy()
    return np.split(coords, np.cumsum(point_lists.value_lengths())[:-1])
