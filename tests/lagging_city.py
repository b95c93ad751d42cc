"""Synthetic city dataset with three four-cell hotspots and a distinct validation lag per ticket."""

from __future__ import annotations

from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tests.helpers import records, table, updates

NUM_TICKETS = 300


def write_city_dataset(spark: SparkSession, output_dir: Path) -> str:
    """Write the tickets as records and a CSV export, plus one late-arriving ticket as an update."""
    tickets_df = records(spark, *map(_make_ticket, range(NUM_TICKETS)))
    export_csv = tickets_df.drop("source_order").toPandas().to_csv(index=False)
    tables = {
        "violation_records": tickets_df,
        "record_updates": updates(spark, 1, {**_make_ticket(0), "id": "late"}),
        "parking_labels": table(spark, "violation string", [("NO PARKING",)]),
        "export_files": table(
            spark,
            "file_name string, content string",
            [("police_violation_anonymized.csv", export_csv)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def _make_ticket(number: int) -> dict[str, Any]:
    """Build a ticket near a corner shared by four cells, validated after ``number`` minutes."""
    return {
        "latitude": 12.99965 + 0.0002 * (number % 2) + 0.015 * (number % 3),
        "longitude": 77.49965 + 0.0002 * (number // 2 % 2),
        "vehicle_number": f"V{number % 50}",
        "validation_timestamp": f"2025-03-03 {10 + number // 60}:{number % 60:02}:00+00",
    }
