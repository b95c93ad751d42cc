"""Read raw CSV exports that differ in column order, line endings and null markers.

Spark's CSV source applies one header to all files, cannot report how many fields a record had, and
reads a file with line breaks inside quotes in a single task. This module instead splits files into
blocks and reads them twice. The first pass produces one row per block with its quote parity. Running
sums over those rows determine whether each block starts inside a quoted field, which record numbers
it holds and whether its last record is terminated. The second pass parses each block in the task
that reads it, so records are never shuffled and their length is not limited.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from typing import Any, BinaryIO
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from kerbscope.functions.literals import text, string_array
from kerbscope.functions.numbers import parse_number, percent
from kerbscope.operators.frames import aggregate, assign, materialise, over
from kerbscope.operators.joins import lookup_join
from kerbscope.session import parallelism, session_conf
from kerbscope.sources import storage
from kerbscope.sources.compression import (
    CorruptArchiveError,
    compression_suffix,
    open_unpacked,
)
from kerbscope.sources.csv_blocks import (
    END_OF_FILE,
    BlockScan,
    first_record,
    read_records,
    survey,
)
from kerbscope.sources.files import create_file, file_sizes, is_supported_path
from kerbscope.sources.schema import (
    COORDINATE_COLUMNS,
    SOURCE_COLUMNS,
    column_comparison_exprs,
)

EXPORT_PATTERN = "*police*violation*anonymized*.csv"

# Values treated as null when they match the entire field.
MISSING_VALUES = (
    "",
    "NULL",
    "null",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BLOCK_BYTES = 128 * 2**20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Names that don't match would be hidden or invalid in storage, so they are encoded and prefixed.
_PLAIN_FILE_NAME = re.compile(r"[^._%/\\:\x00-\x1f][^/\\:\x00-\x1f]*")
_ESCAPE_MARKER = "%%"

_BLOCK_SCAN_TYPE = pa.struct(
    {
        **dict.fromkeys(BlockScan._fields, pa.int64()),
        "header": pa.binary(),
        "damage": pa.string(),
    }
)

# Block-level columns copied onto every record.
_BLOCK_COLUMNS = ["file_name", "stored_name", "width", "places"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Exports:
    """Export files that have been profiled and are ready to parse.

    Attributes:
        blocks: One row per block, with its file's ``header`` and its record range. The
            ``stored_name`` is the ``file_name`` plus any compression suffix.
        tasks: Number of partitions to spread the blocks over, or 0 to skip repartitioning.
    """

    blocks: DataFrame
    tasks: int = 0

    def records(self) -> DataFrame:
        """Return ``file_name``, ``record_no``, the typed source columns and ``stored_name``.

        Columns are matched by header name: missing ones are null and extra ones are dropped. Records
        shorter than the header are padded with nulls; longer ones are excluded (see ``overlong``).
        """
        valid_df = self._split().where("array_size(fields) <= width")
        field_exprs = {
            name: _unquote_expr(f"get(fields, places[{i}])")
            for i, name in enumerate(SOURCE_COLUMNS)
        }
        column_exprs = (
            f"{_nullify_missing_expr(name)} AS {name}" for name in SOURCE_COLUMNS
        )
        parsed_df = assign(valid_df, **field_exprs)
        return parsed_df.selectExpr(
            "file_name", "record_no", *column_exprs, "stored_name"
        )

    def overlong(self, report: DataFrame | None = None) -> DataFrame:
        """Return records with more fields than the header, whose columns may be misaligned.

        If ``report`` is given, only the files containing such records are reread.
        """
        blocks = self.blocks
        if report is not None:
            blocks = blocks.join(
                report.where("overlong_records > 0"), "stored_name", "semi"
            )
        overlong_df = (
            replace(self, blocks=blocks)._split().where("array_size(fields) > width")
        )
        return overlong_df.selectExpr(
            "file_name", "record_no", f"{_unquote_array_expr('fields')} AS fields"
        )

    def report(self, records: DataFrame | None = None) -> DataFrame:
        """Return a per-file report of header mismatches, record counts and missing coordinates.

        ``unclosed_quote_in_record`` is the number of the record whose quote is still open at the end
        of the file, or null. Lines inside that quote are excluded from the records. Pass previously
        saved ``records`` to avoid rereading the files. Otherwise the files are read eagerly, in
        batches of a few megabytes.
        """
        if records is None:
            with _limit_arrow_batch_size(self.blocks.sparkSession):
                return materialise(self.report(self.records()))
        counts = aggregate(
            records,
            ["stored_name"],
            row_count="count(*)",
            **{name: f"count_if({name} IS NULL)" for name in COORDINATE_COLUMNS},
        )
        files = self.blocks.where("start = 0").join(counts, "stored_name", "left")
        comparison_exprs = column_comparison_exprs(
            f"coalesce(header, {string_array([])})"
        )
        return files.selectExpr(
            "file_name",
            *(f"{expr} AS {name}" for name, expr in comparison_exprs.items()),
            "coalesce(row_count, 0) AS row_count",
            "greatest(closed_in_file - 1, 0) - coalesce(row_count, 0) AS overlong_records",
            *(
                f"{percent(name, 'row_count')} AS {name}_null_pct"
                for name in COORDINATE_COLUMNS
            ),
            "IF(ends_open, closed_in_file, NULL) AS unclosed_quote_in_record",
            "stored_name",
        )

    def _split(self) -> DataFrame:
        """Return each non-header record with its ``record_no`` and still-quoted ``fields``."""
        expected_columns = string_array(SOURCE_COLUMNS)
        positions_expr = f"transform({expected_columns}, name -> int(array_position(header, name)) - 1)"
        blocks = assign(
            self.blocks.where("own_records > 0"),
            width="size(header)",
            places=positions_expr,
        )
        blocks = blocks.repartition(self.tasks) if self.tasks else blocks
        schema = (
            blocks.select(_BLOCK_COLUMNS)
            .schema.add("record_no", "long")
            .add("record", "binary")
        )
        records = (
            blocks.drop("header")
            .mapInArrow(_parse_blocks, schema)
            .where("record_no > 0")
        )
        # Without the explode, Spark would re-evaluate the split for every filter on the fields.
        return assign(records, fields=f"explode(array({_fields('record')}))")


def read_exports(
    spark: SparkSession,
    path: str,
    pattern: str = EXPORT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> Exports:
    """Profile a single export file, or every file in a folder whose name matches ``pattern``.

    Names may have an extra ``.zip``, ``.gz``, ``.bz2`` or ``.xz`` suffix. A compressed file is
    streamed by one task, while an uncompressed one is split into blocks of ``block_bytes``.

    Tasks seek to their blocks using PyArrow. On file systems that PyArrow cannot open, Spark reads
    each file whole instead, which gives the same rows but fails on files over 2 GB.

    Raises:
        FileNotFoundError: If no file matches.
        CorruptArchiveError: If a compressed file cannot be fully read.
    """
    root = storage.qualify_path(spark, path)
    can_seek = is_supported_path(root)
    sizes = file_sizes(root) if can_seek else storage.file_sizes(spark, root)
    files = _filter_export_files(sizes, root, pattern)
    if not files:
        raise FileNotFoundError(
            f"No file in {path} has a name that matches {pattern!r}."
        )
    if not can_seek:
        profiled_df = _profile_blocks(_read_binary_files(spark, files))
        _raise_on_corrupt_files(profiled_df, files)
        return Exports(_add_file_context(profiled_df))

    min_tasks = math.ceil(sum(file["size"] for file in files) / block_bytes)
    num_tasks = max(min_tasks, min(len(files), parallelism(spark)))
    step = f"IF(file_name = stored_name, {block_bytes}L, {END_OF_FILE}L)"
    blocks = spark.createDataFrame(pa.Table.from_pylist(files))
    blocks = assign(
        blocks, start=f"explode(sequence(0L, greatest(size - 1, 0L), {step}))"
    )
    profiled_df = materialise(
        _profile_blocks(assign(blocks, stop=f"start + {step}").repartition(num_tasks))
    )

    _raise_on_corrupt_files(profiled_df, files)
    file_window = over(["stored_name"])
    running_window = over(["stored_name"], ["start"])
    enriched_df = _add_file_context(
        profiled_df,
        f"sum({{}}) {running_window}",
        f"sum({{}}) {file_window}",
        f"max({{}}) {file_window}",
    )
    return Exports(enriched_df, num_tasks)


def read_archive(archive: DataFrame) -> Exports:
    """Read exports from a table of ``file_name`` and ``content``, one file per row."""
    blocks = archive.selectExpr(
        "file_name",
        "file_name AS stored_name",
        "binary(coalesce(content, '')) AS content",
        "0L AS start",
        f"{END_OF_FILE}L AS stop",
    )
    return Exports(_add_file_context(_profile_blocks(blocks)))


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write each archive row to a file in ``folder``, directly from the executors.

    Names that would be hidden are escaped; ``read_exports`` restores the originals.
    """
    root = storage.qualify_path(archive.sparkSession, folder)
    storage.make_folder(archive.sparkSession, root)

    def write_files(batches: Batches) -> Batches:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                with create_file(f"{root}/{_escape_file_name(name)}") as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    written_df = archive.mapInArrow(write_files, "file_name string")
    with _limit_arrow_batch_size(archive.sparkSession):
        written_df.write.format("noop").mode("append").save()


def name_matches(name: str, pattern: str = EXPORT_PATTERN) -> str:
    """Build a SQL predicate that matches a file name against a ``*`` and ``?`` glob pattern."""
    escaped = re.sub(r"[%_\\]", r"\\\g<0>", pattern)
    return f"{name} LIKE {text(escaped.replace('*', '%').replace('?', '_'))}"


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps the Arrow batch size, unless the session already sets it.

    Spark's default batches hold up to 64 MB, and each worker keeps several copies.
    """
    is_configured = spark.conf.get(_BATCH_BYTES_KEY, None) is not None
    return session_conf(
        spark, {} if is_configured else {_BATCH_BYTES_KEY: str(_BATCH_BYTES)}
    )


def _escape_file_name(name: str) -> str:
    if ".." in name.split("/"):
        raise ValueError(f"{name!r} cannot be the name of a file in the folder.")
    return (
        name
        if _PLAIN_FILE_NAME.fullmatch(name)
        else _ESCAPE_MARKER + quote(name, safe=" ")
    )


def _filter_export_files(
    sizes: dict[str, int], root: str, pattern: str
) -> list[dict[str, Any]]:
    files = []
    for file_path, size in sizes.items():
        base_name = stored_name = file_path.rpartition("/")[2]
        if base_name.startswith(_ESCAPE_MARKER):
            stored_name = unquote(base_name.removeprefix(_ESCAPE_MARKER))
        name = stored_name.removesuffix(compression_suffix(stored_name))
        if file_path == root or (
            fnmatchcase(name, pattern) and not base_name.startswith((".", "_"))
        ):
            files.append(
                {
                    "file_name": name,
                    "stored_name": stored_name,
                    "path": file_path,
                    "size": size,
                }
            )
    return files


def _read_binary_files(spark: SparkSession, files: list[dict[str, Any]]) -> DataFrame:
    """Load each file as a single block with its ``content``, using Spark's binaryFile source."""
    base_name_expr = "substring_index(path, '/', -1)"
    files_df = assign(
        spark.createDataFrame(pa.Table.from_pylist(files)), listed_name=base_name_expr
    )
    paths = [storage.escape_glob(file["path"]) for file in files]
    content_df = assign(
        spark.read.format("binaryFile").load(paths), listed_name=base_name_expr
    )
    joined_df = lookup_join(
        content_df.select("listed_name", "content"), files_df, ["listed_name"]
    )
    # Spark skips empty files, but they still need a row in the report.
    blocks = joined_df.where("size > 0").unionByName(
        assign(files_df.where("size = 0"), content="X''")
    )
    return assign(blocks.drop("listed_name"), start="0L", stop=f"{END_OF_FILE}L")


def _raise_on_corrupt_files(
    profiled_df: DataFrame, files: list[dict[str, Any]]
) -> None:
    if any(file["file_name"] != file["stored_name"] for file in files):
        errors_df = profiled_df.select("stored_name", "path", "survey.damage").where(
            "damage IS NOT NULL"
        )
        if first_error := errors_df.orderBy("stored_name").first():
            raise CorruptArchiveError(
                f"Cannot unpack {first_error.path}: {first_error.damage}."
            )


def _open_block(block: dict[str, Any]) -> AbstractContextManager[BinaryIO]:
    return open_unpacked(block.get("path", ""), block.get("content"))


def _profile_blocks(blocks: DataFrame) -> DataFrame:
    """Add a ``survey`` struct of scan results, including the header for each file's first block."""

    def scan_block(block: dict[str, Any]) -> dict[str, Any]:
        try:
            with _open_block(block) as stream:
                header = None if block["start"] else first_record(stream)
                return {
                    **survey(stream, block["start"], block["stop"])._asdict(),
                    "header": header,
                }
        except CorruptArchiveError as error:
            return {"damage": str(error)}

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "survey", pa.array(map(scan_block, batch.to_pylist()), _BLOCK_SCAN_TYPE)
            )

    schema = blocks.schema.toNullable().add("survey", from_arrow_type(_BLOCK_SCAN_TYPE))
    return blocks.mapInArrow(scan_batches, schema)


def _add_file_context(
    profiled_df: DataFrame,
    running_sum: str = "{}",
    file_sum: str = "{}",
    file_value: str = "{}",
) -> DataFrame:
    """Add each block's initial quote state, record range and file header.

    The SQL templates compute a value's running sum through the block, its sum over the file, and its
    single non-null value in the file. The defaults assume one block per file.
    """
    quote_state_df = assign(
        profiled_df,
        is_open=f"({running_sum.format('survey.flips')} - survey.flips) % 2 = 1",
    )
    counts_df = assign(
        assign(
            quote_state_df,
            begun="IF(is_open, survey.begun_if_open, survey.begun_if_closed)",
        ),
        first_record=f"{running_sum.format('begun')} - begun",
        ends_open=f"{file_sum.format('survey.flips')} % 2 = 1",
        closed_in_file=f"{file_sum.format('begun')} - {file_sum.format('survey.flips')} % 2",
        header=file_value.format("survey.header"),
    )
    return assign(
        counts_df.drop("survey"),
        own_records="least(begun, closed_in_file - first_record)",
        header=_unquote_array_expr(_fields("header")),
    )


def _parse_blocks(batches: Batches) -> Batches:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        (block,) = row.to_pylist()
        record_no = block["first_record"]
        count = block["own_records"]
        with _open_block(block) as stream:
            for chunk in read_records(stream, block["start"], block["is_open"], count):
                metadata = row.select(_BLOCK_COLUMNS).take(
                    np.zeros(len(chunk), dtype=np.int32)
                )
                record_numbers = pa.array(record_no + np.arange(len(chunk)))
                yield metadata.append_column("record_no", record_numbers).append_column(
                    "record", chunk
                )
                record_no += len(chunk)


def _fields(record: str) -> str:
    line = f"string({record})"
    line = rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    return f"regexp_extract_all(concat({line}, ','), {text(_FIELD_AND_COMMA)}, 1)"


def _unquote_expr(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF({field} LIKE '"%"', {unquoted}, {field})"""


def _unquote_array_expr(fields: str) -> str:
    return f"transform({fields}, field -> {_unquote_expr('field')})"


def _nullify_missing_expr(name: str) -> str:
    if name in COORDINATE_COLUMNS:
        return parse_number(name)
    return f"IF({name} IN ({', '.join(map(text, MISSING_VALUES))}), NULL, {name})"
