"""The output directory through which the stages of a run share their results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbscope.session import new_work_folder, run_concurrently
from kerbscope.sources import formats
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.versions import VersionStore

_FORMAT_BY_SUFFIX = {"_stats": "json", "_counts": "csv"}


class RunFolder:
    """Store named outputs: ``*_stats`` as JSON, ``*_counts`` as CSV with a header, others as Parquet."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """Without a ``path``, a new folder under ``spark.checkpoint.dir`` is used."""
        self.spark = spark
        self.path = path or new_work_folder(spark, "run")

    def has(self, name: str) -> bool:
        """Return whether an output exists and is complete."""
        return formats.is_saved(self.spark, f"{self.path}/{name}")

    def load(self, name: str) -> DataFrame:
        """Read an output, raising ``MissingOutputError`` if it is missing or incomplete."""
        if name == "events":
            return self.events().read()
        if name == "offenders":
            return self.offenders().read().drop("state")
        return self._as_saved(name)

    def events(self) -> LayeredTable:
        """Return the events table, to which later deliveries can append layers."""
        return self._growing("events")

    def offenders(self) -> LayeredTable:
        """Return the table of vehicles and their ``state``, into which later deliveries can upsert."""
        return self._growing("offenders", ["vehicle_number"])

    def save(self, **outputs: DataFrame) -> None:
        """Write a new version of each output concurrently. A failed write keeps the previous version.

        Raises:
            FileExistsError: If an output path contains unrelated data. Nothing is written then.
        """
        self.require_room(*outputs)
        run_concurrently(
            self.spark,
            *(partial(self._save_one, *output) for output in outputs.items()),
        )

    def require_room(self, *names: str) -> None:
        """Raise ``FileExistsError`` if an output path contains anything other than its versions."""
        for name in names:
            if VersionStore(self.spark, f"{self.path}/{name}").holds_other_data():
                raise FileExistsError(
                    f"{self.path}/{name} holds other data; use another folder."
                )

    def _growing(self, name: str, key: Sequence[str] = ()) -> LayeredTable:
        """Open an output as a layered table. Layers are stored per version, so a new save resets them."""
        data_dir = formats.resolve_data_folder(self.spark, f"{self.path}/{name}")
        base_df = formats.load(self.spark, data_dir)
        return LayeredTable(self.spark, f"{data_dir}/_deliveries", key, origin=base_df)

    def _as_saved(self, name: str) -> DataFrame:
        return formats.load(self.spark, f"{self.path}/{name}", _infer_format(name))

    def _save_one(self, name: str, df: DataFrame) -> None:
        file_format = _infer_format(name)
        # JSON and CSV outputs have only a few rows and are easier to open as a single file.
        formats.save(
            df if file_format == "parquet" else df.coalesce(1),
            f"{self.path}/{name}",
            file_format,
        )


def _infer_format(name: str) -> str:
    return next(
        (fmt for suffix, fmt in _FORMAT_BY_SUFFIX.items() if name.endswith(suffix)),
        "parquet",
    )
