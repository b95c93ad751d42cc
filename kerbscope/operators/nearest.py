"""Exact nearest-neighbour joins in at most two passes, at any point density.

Targets are partitioned into spatial tiles with bounded row counts, so dense areas get many small
tiles and sparse areas a few large ones. The first pass searches each query's home tile. The second
pass handles only queries whose neighbours could lie across a tile boundary. It searches the other
tiles within their search radius (``reach``) and shuffles only the targets near those boundaries.

The generic operators work in Euclidean space. Queries have a numeric id ``src`` and a coordinate
array ``src_at``; targets have ``dst`` and ``dst_at``. Ids are unique within a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbscope.functions.geo import haversine_km, unit_vector
from kerbscope.functions.literals import double
from kerbscope.operators.frames import aggregate, assign, materialise
from kerbscope.operators.tiling import Tiling, search_tile
from kerbscope.session import task_rows

_TILE_ROWS = 20_000
_SAMPLES_PER_TILE = 32
# Caps the sample used to choose tile boundaries; past a billion targets the tiles grow instead.
_MAX_TILES = 50_000

# Groups are offset along an extra axis by more than even the unlimited search radius.
_UNLIMITED = 1e50
_GROUP_SPACING = 1e100

# Unit-sphere chord lengths that differ by less than this (under a micrometre on Earth) may be ties.
_CHORD_TOLERANCE = 1e-13


def geo_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    by: Sequence[str],
    rows: tuple[int, int],
    are_same: bool = False,
) -> DataFrame:
    """Add ``neighbours`` to each query: ``dst`` and the coordinates of its ``k`` nearest targets.

    Queries have ``src``, targets ``dst``, and both ``latitude`` and ``longitude``. Neighbours are
    sorted by distance, with ties broken by the lower ``dst``. ``rows`` gives upper bounds on the
    query and target counts. Set ``are_same`` for a self-join.
    """
    position_expr = f"array({', '.join(unit_vector('latitude', 'longitude'))})"
    targets = targets.selectExpr(
        *by, "dst", "latitude", "longitude", f"{position_expr} AS dst_at"
    )
    queries = assign(queries, src_at=position_expr)
    candidates = nearest_neighbours(
        queries, targets, k, by, rows, _CHORD_TOLERANCE, position_expr, are_same
    )
    # Chord length only selects the candidates. Rank them by the haversine distance that users see.
    sort_struct = f"struct({neighbour_distance_km('other')}, other.dst, other AS other)"
    with_distances = f"transform(neighbours, other -> {sort_struct})"
    return assign(
        candidates, neighbours=f"slice(sort_array({with_distances}).other, 1, {k})"
    ).drop("src_at")


def geo_self_neighbours(
    points: DataFrame, k: int, by: Sequence[str], rows: int
) -> DataFrame:
    """Run ``geo_nearest_neighbours`` as a self-join on points with id ``src``, keeping self-matches."""
    targets = points.withColumnRenamed("src", "dst")
    return geo_nearest_neighbours(points, targets, k, by, (rows, rows), are_same=True)


def neighbour_distance_km(neighbour: str) -> str:
    """Build the SQL for the haversine distance from a query to one of its ``neighbours``."""
    return haversine_km(
        "latitude", "longitude", f"{neighbour}.latitude", f"{neighbour}.longitude"
    )


def knn_join(points: DataFrame, k: int, by: Sequence[str], rows: int) -> DataFrame:
    """Pair each point with its ``k`` nearest other points.

    Returns the ``by`` columns, ``src``, ``dst``, ``distance_km`` and ``nn_rank``.
    """
    excluding_self = f"slice(filter(neighbours, other -> other.dst != src), 1, {k})"
    exploded = geo_self_neighbours(points, k + 1, by, rows).selectExpr(
        "*", f"posexplode({excluding_self}) AS (at, other)"
    )
    return exploded.selectExpr(
        *by,
        "src",
        "other.dst AS dst",
        f"{neighbour_distance_km('other')} AS distance_km",
        "at + 1 AS nn_rank",
    )


def nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    by: Sequence[str],
    rows: tuple[int, int],
    tolerance: float = 0.0,
    position_expr: str | None = None,
    are_same: bool = False,
) -> DataFrame:
    """Add ``neighbours`` to each query: ``distance`` and the columns of its ``k`` nearest targets.

    Targets less than ``tolerance`` beyond the k-th neighbour are also included.

    Two options reduce the shuffle size: ``position_expr``, which derives ``src_at`` and ``dst_at``
    from a row's other columns, and ``are_same``, which marks a self-join.
    """
    tiles = _TiledTargets(targets, by, *rows, position_expr)
    tiled_queries = assign(queries, reach=f"{_UNLIMITED}").withColumn(
        "_tile", tiles.home("src_at")
    )
    if not tiles.are_several:
        return tiles.search(tiled_queries, k, tolerance).drop("reach")

    radius_expr = f"coalesce(get(neighbours, {k - 1}).distance + {double(tolerance)}, {_UNLIMITED})"
    first_pass = assign(
        tiles.search(tiled_queries, k, tolerance, are_same=are_same), reach=radius_expr
    )
    first_pass = materialise(first_pass.withColumn("_tiles", tiles.within_reach()))
    resolved = first_pass.where("size(_tiles) = 1").select(
        *queries.columns, "neighbours"
    )
    unresolved = first_pass.where("size(_tiles) > 1").withColumn(
        "_home", tiles.home("src_at")
    )
    unresolved = materialise(unresolved)
    cross_tile_queries = unresolved.selectExpr(
        *queries.columns, "reach", "explode(array_remove(_tiles, _home)) AS _tile"
    )
    second_pass = tiles.search(
        cross_tile_queries,
        k,
        tolerance,
        only=tiles.reached_from_outside(cross_tile_queries),
    )
    candidates = second_pass.drop("reach").unionByName(
        unresolved.select(*resolved.columns)
    )
    merge_expr = "sort_array(flatten(collect_list(neighbours)))"
    merged = aggregate(candidates, queries.columns, neighbours=merge_expr)
    top_k_expr = (
        f"filter(neighbours, (other, at) -> at < {k} OR other.distance < {radius_expr})"
    )
    return resolved.unionByName(assign(merged, neighbours=top_k_expr))


def within_reach(
    queries: DataFrame, targets: DataFrame, by: Sequence[str], rows: tuple[int, int]
) -> DataFrame:
    """Return one row per query-target pair whose distance is at most the query's ``reach``."""
    tiles = _TiledTargets(targets, by, *rows)
    matches = tiles.search(
        queries.withColumn("_tile", F.explode(tiles.within_reach())), None
    )
    return matches.selectExpr(*queries.columns, "inline(neighbours)")


class _TiledTargets:
    """Targets partitioned into tiles, with boundaries chosen from a sample of bounded size."""

    def __init__(
        self,
        targets: DataFrame,
        by: Sequence[str],
        query_rows: int,
        rows: int,
        position_expr: str | None = None,
    ) -> None:
        spark = targets.sparkSession
        tile_rows = min(_TILE_ROWS, task_rows(spark))
        self._by = list(by)
        self._position = position_expr
        min_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = max(min_tasks, math.ceil((query_rows + rows) / task_rows(spark)))
        self._shards = max(1, math.ceil(query_rows / max(rows, tile_rows)))
        self.are_several = rows > tile_rows
        if self.are_several:
            num_tiles = min(math.ceil(rows / tile_rows), _MAX_TILES)
            sampled_targets = targets.sample(
                min(1.0, num_tiles * _SAMPLES_PER_TILE / rows), seed=0
            )
            sample = _to_matrix(
                sampled_targets.select(self._place("dst_at")).toArrow().column(0)
            )
            self._tiling = Tiling(sample, math.ceil(len(sample) / num_tiles))
        self._targets = targets.withColumn("_tile", self.home("dst_at"))

    def _place(self, position_column: str) -> Column:
        group_offset = (
            f"hash({', '.join(self._by)}) * {_GROUP_SPACING}" if self._by else "0D"
        )
        return F.expr(f"array_append({position_column}, {group_offset})")

    def home(self, position_column: str) -> Column:
        """Return the id of the tile that contains a position."""
        if not self.are_several:
            return F.expr("0L")
        tiling = self._tiling

        def find_tile(positions: pa.Array) -> pa.Array:
            return pa.array(tiling.tile_of(_to_matrix(positions)))

        return F.arrow_udf(find_tile, "long")(self._place(position_column))

    def within_reach(self) -> Column:
        """Return the array of tile ids within a query's ``reach``."""
        if not self.are_several:
            return F.expr("array(0L)")
        tiling = self._tiling

        def find_tiles_in_radius(positions: pa.Array, radii: pa.Array) -> pa.Array:
            row_indices, tile_ids = tiling.tiles_within(
                _to_matrix(positions), radii.to_numpy()
            )
            return _to_list_array(
                row_indices,
                pa.array(tile_ids[np.argsort(row_indices, kind="stable")]),
                len(positions),
            )

        return F.arrow_udf(find_tiles_in_radius, "array<long>")(
            self._place("src_at"), "reach"
        )

    def reached_from_outside(self, cross_tile_queries: DataFrame) -> Column:
        """Return a filter for targets within the largest incoming ``reach`` of their tile's boundary."""
        tiling = self._tiling
        max_radii = np.full(self._tiling.boxes, -1.0)
        # This collects one value per tile, so it is bounded by the size of the tiling.
        for tile_id, radius in aggregate(
            cross_tile_queries, ["_tile"], reach="max(reach)"
        ).collect():
            max_radii[tile_id] = radius

        def is_near_boundary(positions: pa.Array) -> pa.Array:
            points = _to_matrix(positions)
            return pa.array(
                tiling.margin_of(points) <= max_radii[tiling.tile_of(points)]
            )

        return F.arrow_udf(is_near_boundary, "boolean")(self._place("dst_at"))

    def _dealt(
        self, rows: DataFrame, keys: Sequence[str], position_column: str
    ) -> DataFrame:
        """Repartition by ``keys`` without shuffling ``position_column``, if it can be recomputed."""
        if not (self.are_several and self._position):
            return rows
        return assign(
            rows.drop(position_column).repartition(self._tasks, *keys),
            **{position_column: self._position},
        )

    def search(
        self,
        queries: DataFrame,
        k: int | None,
        tolerance: float = 0.0,
        only: Column | None = None,
        are_same: bool = False,
    ) -> DataFrame:
        """Find each query's neighbours within the tile given by its ``_tile`` column.

        If queries far outnumber targets, they are salted into shards and the tile's targets are
        replicated to each shard. ``only`` filters the targets. Set ``are_same`` if each tile's
        queries are also its targets, so that the queries serve as both sides.
        """
        keys = [*self._by, "_tile", "_shard"]
        queries = assign(
            queries, _shard=f"CAST(pmod(hash(src), {self._shards}) AS INT)"
        )
        targets = self._targets if only is None else self._targets.where(only)
        targets = assign(targets, _shard=f"explode(sequence(0, {self._shards - 1}))")
        query_fields = [
            field for field in queries.dtypes if field[0] not in ("_tile", "_shard")
        ]
        target_fields = [
            field
            for field in targets.dtypes
            if field[0] not in (*keys, "dst_at", "dst")
        ]
        target_fields.insert(0, ("dst", dict(targets.dtypes)["dst"]))

        def find_neighbours(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
            tile_targets = tile_targets.sort_by("dst")
            query_arrays = (
                _to_matrix(tile_queries["src_at"]),
                tile_queries["reach"].to_numpy(),
            )
            query_indices, target_indices, distances = search_tile(
                *query_arrays, _to_matrix(tile_targets["dst_at"]), k, tolerance
            )
            target_columns = {
                name: tile_targets[name].take(target_indices).combine_chunks()
                for name, _ in target_fields
            }
            neighbours = pa.StructArray.from_arrays(
                [distances, *target_columns.values()], ["distance", *target_columns]
            )
            query_columns = {name: tile_queries[name] for name, _ in query_fields}
            return pa.table(
                {
                    **query_columns,
                    "neighbours": _to_list_array(
                        query_indices, neighbours, len(tile_queries)
                    ),
                }
            )

        def find_self_neighbours(points: pa.Table) -> pa.Table:
            tile_targets = points.append_column("dst", points["src"])
            return find_neighbours(
                points, tile_targets.append_column("dst_at", points["src_at"])
            )

        neighbour_schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in [("distance", "double"), *target_fields]
        )
        output_fields = [
            *query_fields,
            ("neighbours", f"array<struct<{neighbour_schema}>>"),
        ]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in output_fields)
        queries_by_tile = self._dealt(queries, keys, "src_at").groupBy(*keys)
        if are_same:
            return queries_by_tile.applyInArrow(find_self_neighbours, schema)
        # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
        targets = self._dealt(targets.toDF(*targets.columns), keys, "dst_at")
        return queries_by_tile.cogroup(targets.groupBy(*keys)).applyInArrow(
            find_neighbours, schema
        )


def _to_matrix(positions: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a matrix with one row per list."""
    if len(positions) == 0:
        return np.empty((0, 1))
    return pc.list_flatten(positions).to_numpy().reshape(len(positions), -1)


def _to_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.Array:
    """Group ``values``, which must be sorted by parent index, into ``num_lists`` lists."""
    end_offsets = np.cumsum(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(
        np.concatenate([[0], end_offsets]).astype(np.int32), values
    )
