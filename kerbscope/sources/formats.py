"""Save results as Parquet, CSV with a header or JSON, and load them back unchanged.

Each output is a folder. Its schema is written next to the data once the data is complete, so readers
get the same types without inference and never mistake a partial write for a complete one. A
replaceable output is a ``VersionStore`` of such folders, so nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbscope.sources import storage
from kerbscope.sources.versions import VersionStore

SCHEMA_FILE = "_schema.json"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": _TIMESTAMP_FORMAT,
        "timeZone": "UTC",
    },
}


class MissingOutputError(FileNotFoundError):
    """Raised when a required saved output is missing or incomplete."""


def save(
    frame: DataFrame,
    path: str,
    kind: str = "parquet",
    replace: bool = True,
    partition_by: Sequence[str] = (),
    regroup: bool = True,
) -> None:
    """Write ``frame`` to the folder ``path``, which must not exist unless ``replace`` is set.

    With ``replace``, the rows are published as a new version. They may be derived from the previous
    version, which ``load`` still returns if the write fails.

    With ``regroup``, rows are rebalanced by ``partition_by`` so that each partition gets few files.
    Without it, every task writes a file to each partition for which it has rows.
    """
    if replace:
        versions = VersionStore(frame.sparkSession, path)
        draft = versions.draft()
        save(frame, draft.folder, kind, False, partition_by, regroup)
        versions.publish(draft)
        return
    writer = frame.write
    if partition_by:
        output_df = frame.hint("rebalance", *partition_by) if regroup else frame
        writer = output_df.write.partitionBy(*partition_by)
    writer.format(kind).options(**_FORMAT_OPTIONS[kind]).mode("errorifexists").save(
        path
    )
    storage.write_text(frame.sparkSession, f"{path}/{SCHEMA_FILE}", frame.schema.json())


def resolve_data_folder(spark: SparkSession, path: str) -> str:
    """Return an output's current data folder, for tools that are not version-aware."""
    current = VersionStore(spark, path).current()
    return current.folder if current else path


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``save`` has ever completed for ``path``."""
    return _read_saved_schema(spark, resolve_data_folder(spark, path)) is not None


def load(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame:
    """Load the latest saved output. Later versions do not affect the returned DataFrame."""
    folder = resolve_data_folder(spark, path)
    schema = _read_saved_schema(spark, folder)
    if schema is None:
        raise MissingOutputError(f"No complete {kind} output at {path}.")
    reader = spark.read.format(kind).options(**_FORMAT_OPTIONS[kind]).schema(schema)
    return reader.load(storage.escape_glob(folder))


def load_parts(spark: SparkSession, folder: str, parts: Sequence[str]) -> DataFrame:
    """Load the named files or partition folders of a Parquet output without listing the rest."""
    reader = spark.read.schema(_read_saved_schema(spark, folder)).option(
        "basePath", folder
    )
    return reader.parquet(*(storage.escape_glob(f"{folder}/{part}") for part in parts))


def read_json_document(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read an externally written JSON document, pretty-printed or not, as a single row."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def _read_saved_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = storage.read_json(spark, f"{path}/{SCHEMA_FILE}")
    return None if schema_json is None else StructType.fromJson(schema_json)
