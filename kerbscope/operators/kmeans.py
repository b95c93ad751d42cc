"""Weighted k-means with deterministic results and no empty clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from kerbscope.functions.literals import double
from kerbscope.functions.numbers import euclidean_distance
from kerbscope.operators.frames import (
    aggregate,
    assign,
    materialise,
    row_count,
    top_rows,
)

# Initialisation depends on the partitioning, so derive the partitioning from the data alone.
_ROWS_PER_PARTITION = 50_000
_MIN_PARTITIONS = 2

_MOST_ITERATIONS = 200


def k_means(
    points: DataFrame, keys: Sequence[str], k: int, tolerance: float, starts: int = 1
) -> DataFrame:
    """Cluster points with ``at`` and ``weight``, adding ``group_id``, ``centre`` and ``distance``.

    Each point is assigned to its nearest centre, and each centre is within ``tolerance`` of its
    cluster's weighted mean. There are ``k`` clusters unless there are fewer distinct points.
    Clusters are numbered in the sort order of their centres, and the best of ``starts``
    initialisations is kept.
    """
    points = materialise(points)
    if row_count(points) == 0:
        return assign(points, group_id="0", centre="at", distance="0D")
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(row_count(points) / _ROWS_PER_PARTITION)
    )
    partitioned = points.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    training = materialise(
        partitioned.select(array_to_vector("at").alias("features"), "weight")
    )
    # The block solver fails if initialisation finds fewer than k distinct points.
    estimator = KMeans(
        k=k,
        weightCol="weight",
        solver="row",
        tol=tolerance / 2,
        maxIter=_MOST_ITERATIONS,
    )
    models = [estimator.setSeed(seed).fit(training) for seed in range(starts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _with_nearest_centre(
        points,
        _refine_centres(
            points, keys, np.array(best_model.clusterCenters()), k, tolerance
        ),
    )


def _refine_centres(
    points: DataFrame,
    keys: Sequence[str],
    centres: np.ndarray,
    k: int,
    tolerance: float,
) -> np.ndarray:
    """Refine the fitted centres until the guarantees of ``k_means`` hold, usually in one pass."""
    axis_means = (
        f"sum(at[{axis}] * weight) / sum(weight)" for axis in range(centres.shape[1])
    )
    mean_expr = f"array({', '.join(axis_means)})"
    for _ in range(_MOST_ITERATIONS):
        centres = np.unique(centres, axis=0)
        assigned = _with_nearest_centre(points, centres)
        clusters = aggregate(
            assigned, ["group_id"], mean=mean_expr, is_spread="min(at) != max(at)"
        ).collect()
        means = np.array([cluster.mean for cluster in clusters])
        active_centres = centres[[cluster.group_id for cluster in clusters]]
        if np.linalg.norm(means - active_centres, axis=1).max() > tolerance:
            centres = means
        elif len(clusters) < k and (
            splittable_ids := [
                cluster.group_id for cluster in clusters if cluster.is_spread
            ]
        ):
            candidates = assigned.where(assigned.group_id.isin(splittable_ids))
            centres = np.vstack(
                [
                    active_centres,
                    top_rows(candidates, ["-distance", *keys], 1).first().at,
                ]
            )
        else:
            return np.unique(active_centres, axis=0)
    raise RuntimeError(f"k-means did not settle within {_MOST_ITERATIONS} iterations.")


def _with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    centres_sql = ", ".join(
        f"array({', '.join(map(double, centre))})" for centre in centres
    )
    with_distances = assign(
        points,
        _gaps=f"transform(array({centres_sql}), centre -> {euclidean_distance('at', 'centre')})",
    )
    assigned = assign(
        with_distances,
        group_id="int(array_position(_gaps, array_min(_gaps)) - 1)",
        distance="array_min(_gaps)",
    )
    return assign(assigned, centre=f"array({centres_sql})[group_id]").drop("_gaps")
