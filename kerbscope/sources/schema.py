"""The schema of the police export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions.literals import string_array

# The columns of an export, in their expected order.
SOURCE_COLUMNS = (
    "id",
    "latitude",
    "longitude",
    "location",
    "vehicle_number",
    "vehicle_type",
    "description",
    "violation_type",
    "offence_code",
    "created_datetime",
    "closed_datetime",
    "modified_datetime",
    "device_id",
    "created_by_id",
    "center_code",
    "police_station",
    "data_sent_to_scita",
    "junction_name",
    "action_taken_timestamp",
    "data_sent_to_scita_timestamp",
    "updated_vehicle_number",
    "updated_vehicle_type",
    "validation_status",
    "validation_timestamp",
)
COORDINATE_COLUMNS = ("latitude", "longitude")
SOURCE_TYPES = {
    name: "double" if name in COORDINATE_COLUMNS else "string"
    for name in SOURCE_COLUMNS
}

_SOURCE_FIELDS_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in SOURCE_TYPES.items()
)
RECORD_SCHEMA = f"source_order bigint, {_SOURCE_FIELDS_DDL}"
UPDATE_SCHEMA = f"update_order bigint, delivery_no int, {_SOURCE_FIELDS_DDL}"

# The junction_name placeholder for a ticket issued between junctions.
NO_JUNCTION = "No Junction"


def with_source_columns(records: DataFrame) -> DataFrame:
    """Cast records to the source schema, using null for missing columns and unparseable values."""
    input_types = dict(records.dtypes)
    select_exprs = {name: "`" + name.replace("`", "``") + "`" for name in input_types}
    for name, dtype in SOURCE_TYPES.items():
        if name not in input_types:
            select_exprs[name] = f"CAST(NULL AS {dtype}) AS {name}"
        elif input_types[name].startswith("array"):
            select_exprs[name] = f"to_json({name}) AS {name}"
        elif input_types[name] == "timestamp":
            select_exprs[name] = (
                f"date_format({name}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX') AS {name}"
            )
        elif input_types[name] != dtype:
            select_exprs[name] = f"try_cast({name} AS {dtype}) AS {name}"
    return records.selectExpr(*select_exprs.values())


def column_comparison_exprs(observed: str) -> dict[str, str]:
    """Return named expressions that compare an array of column names with ``SOURCE_COLUMNS``."""
    expected = string_array(SOURCE_COLUMNS)
    return {
        "observed_column_count": f"size({observed})",
        "columns_match_expected": f"{observed} = {expected}",
        "missing_columns": f"array_except({expected}, {observed})",
        "extra_columns": f"filter({observed}, name -> NOT array_contains({expected}, name))",
    }
