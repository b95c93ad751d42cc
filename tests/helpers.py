"""Helpers for building test inputs and comparing results with Python and DuckDB references."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbscope import sql
from kerbscope.sources.schema import RECORD_SCHEMA, SOURCE_COLUMNS, UPDATE_SCHEMA

INPUT_TABLES = (
    "violation_records",
    "record_updates",
    "export_files",
    "parking_labels",
    "patrol_requests",
    "what_if_picks",
    "device_duties",
)

# This ticket is synthetic, as are all license plates and locations in the tests.
_DEFAULT_TICKET = {
    **dict.fromkeys(SOURCE_COLUMNS),
    "latitude": 13.0,
    "longitude": 77.5,
    "vehicle_number": "V1",
    "violation_type": '["NO PARKING"]',
    "created_datetime": "2025-03-03 10:00:00+00",
}


def records(
    spark: SparkSession, *overrides: dict[str, Any], start: int = 1
) -> DataFrame:
    """Build ordered raw records, each a default ticket with a unique id and field overrides."""
    rows = [
        {**_DEFAULT_TICKET, "source_order": order, "id": f"T{order}", **override}
        for order, override in enumerate(overrides, start)
    ]
    return table(spark, RECORD_SCHEMA, rows)


def updates(
    spark: SparkSession, delivery_no: int, *overrides: dict[str, Any]
) -> DataFrame:
    """Build one delivery of updates, applying field overrides as in ``records``."""
    rows = [
        {
            **_DEFAULT_TICKET,
            "update_order": order,
            "delivery_no": delivery_no,
            **override,
        }
        for order, override in enumerate(overrides, 100 * delivery_no)
    ]
    return table(spark, UPDATE_SCHEMA, rows)


def table(spark: SparkSession, schema: str, rows: Sequence[Any]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and tuples or dicts."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples with naive UTC timestamps."""
    if isinstance(result, DataFrame):
        return _to_sorted_rows(
            (result.select(*columns) if columns else result).toArrow()
        )
    return _to_sorted_rows(result.select(columns) if columns else result)


def assert_rows_equal(actual: Sequence[Any], expected: Sequence[Any]) -> None:
    """Assert that rows match in order, comparing floats with a tolerance of 1e-9."""
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def haversine(
    a: Sequence[float], b: Sequence[float], radius: float = 6371.0088
) -> float:
    """Return the great-circle distance in km between two (latitude, longitude) pairs."""
    hav_lat, hav_lon = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2 for axis in (0, 1)
    )
    hav_angle = (
        hav_lat + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * hav_lon
    )
    return 2 * radius * math.asin(min(1.0, math.sqrt(hav_angle)))


class DuckDbOracle:
    """DuckDB test oracle over a data directory. Statements are materialized on first use."""

    def __init__(self, data_dir: str, updates_as_records: bool = False) -> None:
        self._database = duckdb.connect()
        for name in INPUT_TABLES:
            self._database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        if updates_as_records:
            columns = ", ".join(SOURCE_COLUMNS)
            self._database.execute(f"""
                CREATE OR REPLACE VIEW violation_records AS
                FROM '{data_dir}/violation_records.parquet' UNION ALL
                SELECT delivery_no * 1_000_000_000_000 + update_order, {columns}
                FROM record_updates""")

    def query(self, sql_text: str, dependencies: Sequence[str] = ()) -> pa.Table:
        """Materialize the named statements in ``dependencies``, then run the query."""
        for step in (
            step for name in dependencies for step in sql.resolve_build_order(name)
        ):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {sql.read_statement(step)}"
            )
        return self._database.sql(sql_text).to_arrow_table()

    def rows(self, sql_text: str, dependencies: Sequence[str] = ()) -> list[tuple]:
        """Run a query and return its rows as sorted tuples."""
        return _to_sorted_rows(self.query(sql_text, dependencies))

    def assert_matches(self, name: str, result: pa.Table) -> None:
        """Assert that ``result`` has the same columns, types and rows as the named statement."""
        actual = _normalize_arrow_table(result)
        expected = _normalize_arrow_table(self.query(f"FROM {name}", [name]))
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert_rows_equal(_to_sorted_rows(actual), _to_sorted_rows(expected))


def _normalize_arrow_table(result: pa.Table) -> pa.Table:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    )
    return pa.table(list(columns), names=result.column_names)


def _to_sorted_rows(result: pa.Table) -> list[tuple]:
    rows = zip(
        *(column.to_pylist() for column in _normalize_arrow_table(result).columns)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
