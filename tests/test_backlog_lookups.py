"""Test that a backlog of deliveries shares one lookup of the saved history without changing results."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame

from kerbscope.incremental.queries import refresh_repeat_offenders
from kerbscope.settings import DEFAULTS
from kerbscope.sources.key_index import KeyIndex
from kerbscope.sources.layered_table import LayeredTable
from tests.helpers import records, collect_sorted_rows, table, updates
from tests.job_counters import collect_job_metrics


def test_backlog_lookups_reflect_new_layers_and_compacted_runs(
    spark, tmp_path, either_plan
):
    def make_keyed_df(value, *keys):
        return table(spark, "key string, value int", [(key, value) for key in keys])

    layered_table = LayeredTable(spark, str(tmp_path), ["key"])
    layered_table.write(make_keyed_df(0, None, "a", *(f"old {n}" for n in range(12))))
    backlog_df = make_keyed_df(0, None, "a", "a", "b", "never")
    index = KeyIndex(layered_table, ["key", "value"]).for_backlog(backlog_df)
    assert collect_sorted_rows(index.lookup(backlog_df)) == [(None, 0), ("a", 0)]

    # Write enough rows for the new run to be compacted with the first one.
    layered_table.write(make_keyed_df(1, "a", "b", *(f"new {n}" for n in range(8))))
    entries = collect_sorted_rows(index.matching(backlog_df, ["key"]), "key", "value")
    assert entries == [(None, 0), ("a", 0), ("a", 1), ("b", 1)]
    assert collect_sorted_rows(index.unseen(backlog_df, ["key"], through=0), "key") == [
        ("b",),
        ("never",),
    ]


def test_deliveries_share_single_history_lookup(spark, tmp_path):
    def make_ticket(ticket_id, plate, label_index=0):
        labels = json.dumps([DEFAULTS.labels[label_index]])
        return {"id": ticket_id, "vehicle_number": plate, "violation_type": labels}

    # The license plates are synthetic test data.
    unrelated_tickets = [make_ticket(f"other {n}", f"OTHER {n}") for n in range(1000)]
    existing_tickets = [
        *(make_ticket(f"held {n}", "A") for n in range(3)),
        make_ticket(None, "B"),
    ]
    deliveries = [
        updates(
            spark,
            1,
            make_ticket("new", "A"),
            make_ticket("held 0", "A", 1),
            make_ticket(None, "C"),
        ),
        updates(
            spark,
            2,
            make_ticket("new", "A", 1),
            *[make_ticket("last", "A")] * 2,
            make_ticket("bare", None),
        ),
    ]
    tables = {
        "violation_records": records(spark, *unrelated_tickets, *existing_tickets),
        "record_updates": reduce(DataFrame.union, deliveries),
        "parking_labels": table(spark, "violation string", list(zip(DEFAULTS.labels))),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    results = []
    metrics = collect_job_metrics(
        spark, lambda: results.append(refresh_repeat_offenders(spark, str(tmp_path)))
    )
    # Writing the two tables and their indexes takes six scans, plus one lookup per index.
    assert 0 < metrics["rows_read"] < 9 * len(unrelated_tickets)
    vehicles_df = results[0].where("vehicle_number NOT LIKE 'OTHER %'")
    columns = (
        "vehicle_number",
        "violation_records",
        "previous_records",
        "chronic_since_delivery",
    )
    assert collect_sorted_rows(vehicles_df, *columns) == [
        ("A", 5, 3, 2),
        ("B", 0, 0, None),
    ]
