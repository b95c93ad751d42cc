"""A Parquet table stored as append-only numbered layers, one per delivery or micro-batch."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbscope.operators.frames import assign, first_per_key, group_key
from kerbscope.operators.joins import semi_join_batch
from kerbscope.sources import formats, storage

_ATTEMPT_PATH_PATTERN = re.compile(r"layer=(\d+)/attempt=(\d+)(?:/[^/]*)?$")


class LayeredTable:
    """A table of immutable ``layer=<n>`` folders, each visible only once it is complete.

    Writes are therefore incremental, atomic and idempotent per layer. Without a ``key``, the table
    is the union of its layers. With one, a row replaces rows with the same key in earlier layers,
    which makes every write an upsert. Concurrent writers are not supported. Each attempt to write a
    layer gets its own folder, so nothing is overwritten.

    Each layer is partitioned by the ``partition_by`` columns to allow partition pruning. An
    ``origin`` is a table saved elsewhere that serves as layer 0 without being copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        origin: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partition_by = partition_by
        self._origin = origin
        self._snapshots = f"{path}/_snapshots"

    def last_layer(self) -> int | None:
        """Return the number of the latest complete layer, or None if nothing has been saved."""
        return max(
            self._complete(self.path) or self._complete(self._snapshots), default=None
        )

    def has(self, layer: int) -> bool:
        """Return whether the latest complete layer is ``layer`` or later."""
        latest_layer = self.last_layer()
        return latest_layer is not None and layer <= latest_layer

    def write(self, df: DataFrame, layer: int | None = None) -> None:
        """Write ``df`` as the next layer, or as ``layer`` unless the table already has it."""
        latest_layer = self.last_layer()
        next_layer = 0 if latest_layer is None else latest_layer + 1
        if layer is None or layer >= next_layer:
            self._save(
                df, f"{self.path}/layer={next_layer if layer is None else layer}"
            )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table, or its state as of layer ``through``."""
        base, changes = self._base_and_changes(through)
        base = base.drop("layer")
        if changes is None:
            return base
        if not self.key:
            return base.unionByName(changes.drop("layer"), allowMissingColumns=True)
        changed_keys = changes.selectExpr(f"{group_key(self.key)} AS _key")
        unchanged_df = assign(base, _key=group_key(self.key)).join(
            changed_keys, "_key", "anti"
        )
        return unchanged_df.drop("_key").unionByName(self.newest(changes))

    def added(self, after: int, through: int) -> DataFrame:
        """Return the rows written in layers ``after`` (exclusive) to ``through`` (inclusive)."""
        return self.written(after, through).drop("layer")

    def written(self, after: int | None, through: int | None) -> DataFrame:
        """Like ``added``, but keep the ``layer`` column. If ``after`` is None, start at the base."""
        if after is None:
            base, changes = self._base_and_changes(through)
            return (
                base
                if changes is None
                else base.unionByName(changes, allowMissingColumns=True)
            )
        layers = self._complete(self.path, through)
        change_folders = [folder for layer, folder in layers.items() if layer > after]
        return (
            self._load(change_folders)
            if change_folders
            else self.written(None, None).limit(0)
        )

    def lookup(self, batch: DataFrame, key_filter: str = "true") -> DataFrame:
        """Return the current row for each key in ``batch``.

        ``key_filter`` is a predicate on the key that prunes the scan. All batch keys must satisfy it.
        """
        matched_df = semi_join_batch(
            self.written(None, None).where(key_filter), batch, self.key
        )
        return self.newest(matched_df)

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest ``layer``."""
        return first_per_key(df, self.key, ["layer DESC"]).drop("layer")

    def compact(self) -> None:
        """Write a snapshot so that later reads can skip the existing layers."""
        latest_layer = self.last_layer()
        if latest_layer is not None and latest_layer not in self._complete(
            self._snapshots
        ):
            self._save(
                self.read(latest_layer), f"{self._snapshots}/layer={latest_layer}"
            )

    def _save(self, df: DataFrame, folder: str) -> None:
        attempts = _parse_layer_attempts(
            storage.glob_paths(self.spark, folder, "attempt=*")
        )
        attempt_path = f"{folder}/attempt={attempts[-1][1] + 1 if attempts else 0}"
        formats.save(df, attempt_path, replace=False, partition_by=self._partition_by)

    def _complete(
        self, folder: str, through: int | None = None
    ) -> dict[int, str | None]:
        """Map each complete layer to its folder, in layer order. The origin maps to None."""
        paths = storage.glob_paths(
            self.spark, folder, f"layer=*/attempt=*/{formats.SCHEMA_FILE}"
        )
        layers = {
            n: f"{folder}/layer={n}/attempt={attempt}"
            for n, attempt in _parse_layer_attempts(paths)
        }
        # Layers are written in order, so only the latest can have been interrupted.
        if layers and not formats.is_saved(self.spark, layers[max(layers)]):
            layers.popitem()
        if self._origin is not None and folder == self.path:
            layers = {0: None, **layers}
        return {
            n: layer_path
            for n, layer_path in layers.items()
            if through is None or n <= through
        }

    def _base_and_changes(
        self, through: int | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest usable snapshot (or else the first layer) and any later layers."""
        layers, snapshots = (
            self._complete(root, through) for root in (self.path, self._snapshots)
        )
        if not layers and not snapshots:
            raise formats.MissingOutputError(
                f"The table at {self.path} has no complete layer."
            )
        base_layer, folder = (
            max(snapshots.items()) if snapshots else min(layers.items())
        )
        base = self._origin if folder is None else formats.load(self.spark, folder)
        change_folders = [
            layer_path for layer, layer_path in layers.items() if layer > base_layer
        ]
        return assign(base, layer=f"{base_layer}L"), (
            self._load(change_folders) if change_folders else None
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        schema = formats.load(self.spark, folders[-1]).schema.add("layer", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(storage.escape_glob, folders)).drop("attempt")


def _parse_layer_attempts(paths: Sequence[str]) -> list[tuple[int, ...]]:
    """Parse paths into sorted ``(layer, attempt)`` tuples."""
    return sorted(
        tuple(map(int, _ATTEMPT_PATH_PATTERN.search(path).groups())) for path in paths
    )
