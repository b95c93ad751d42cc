"""Tests for CSV exports, saved outputs and layered tables."""

from __future__ import annotations

import csv
import io
import random
import shutil
from datetime import datetime, timezone

import pytest

from kerbscope.sources import formats, queries
from kerbscope.sources.csv_exports import read_archive, read_exports, unpack_archive
from kerbscope.sources.layered_table import LayeredTable
from kerbscope.sources.schema import SOURCE_COLUMNS
from tests.helpers import collect_sorted_rows, table

# Synthetic export files, most of them deliberately malformed or irregular.
CSV_FILES = {
    "a b+c%20.csv": (
        '\N{BYTE ORDER MARK}"id",latitude,description\r\n\r\n'
        '1,13.5,"two\r\n\r\nlines"\r\n2,north,"say ""hi"", \\"'
    ),
    "reordered.csv": '\ndescription,extra,id\n"NULL",x,3\n NA ,y\n,,,\n,,4\n""\n',
    "header.csv": ",".join(SOURCE_COLUMNS) + "\n",
    "empty.csv": "",
    "_hidden 10:30.csv": "",
    "other.CSV": "id\n9\n",
}


@pytest.fixture(params=["folder", "archive"])
def exports(request, spark, tmp_path):
    archive_df = table(spark, "file_name string, content string", CSV_FILES.items())
    if request.param == "archive":
        return read_archive(archive_df.where("file_name LIKE '%.csv'"))
    unpack_archive(archive_df, str(tmp_path / "drop folder"))
    return read_exports(spark, str(tmp_path / "drop folder"), "*.csv")


def test_each_file_is_parsed_with_its_own_header(exports):
    columns = ("file_name", "record_no", "id", "latitude", "description")
    assert collect_sorted_rows(exports.records(), *columns) == [
        ("a b+c%20.csv", 1, "1", 13.5, "two\r\n\r\nlines"),
        ("a b+c%20.csv", 2, "2", None, 'say "hi", \\'),
        ("reordered.csv", 1, "3", None, None),
        ("reordered.csv", 2, None, None, " NA "),
        ("reordered.csv", 4, "4", None, None),
        ("reordered.csv", 5, None, None, None),
    ]
    assert collect_sorted_rows(exports.overlong()) == [
        ("reordered.csv", 3, ["", "", "", ""])
    ]


def test_report_profiles_files_without_rejecting_them(exports):
    columns = (
        "observed_column_count",
        "columns_match_expected",
        "extra_columns",
        "row_count",
    )
    report_df = exports.report()
    assert collect_sorted_rows(
        report_df, "file_name", *columns, "overlong_records", "latitude_null_pct"
    ) == [
        ("_hidden 10:30.csv", 0, False, [], 0, 0, None),
        ("a b+c%20.csv", 3, False, [], 2, 0, 50.0),
        ("empty.csv", 0, False, [], 0, 0, None),
        ("header.csv", 24, True, [], 0, 0, None),
        ("reordered.csv", 3, False, ["extra"], 4, 1, 100.0),
    ]


def test_large_file_parses_quoted_fields_spanning_block_boundaries(spark, tmp_path):
    rng = random.Random(0)
    descriptions = [
        "x" + "".join(rng.choices('ab ,"\né', k=rng.choice([5, 40, 3000])))
        for _ in range(120)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("id", "description"), *enumerate(descriptions, start=1)]
    )
    path = tmp_path / "any [name].txt"
    path.write_bytes(buffer.getvalue().encode())
    records_df = read_exports(spark, str(path), block_bytes=2500).records()
    expected = [
        (record_no, str(record_no), text)
        for record_no, text in enumerate(descriptions, start=1)
    ]
    assert collect_sorted_rows(records_df, "record_no", "id", "description") == expected


def test_quote_in_unquoted_field_does_not_consume_later_records(spark):
    content = 'description,id\n5" gap,1\n"a,b",2\n'
    exports = read_archive(
        table(spark, "file_name string, content string", [("a.csv", content)])
    )
    assert collect_sorted_rows(exports.records(), "id", "description") == [
        ("1", '5" gap'),
        ("2", "a,b"),
    ]


@pytest.mark.parametrize("rest", ["x,9\n" * 2, "x,9\n" * 50 + 'a ""quote"",3'])
def test_record_with_unclosed_quote_is_reported_and_excluded(spark, rest):
    content = f'description,id\n"two\nlines",1\n"left open,2\n{rest}'
    files = [("a.csv", content), ("b.csv", '"id\n1\n'), ("c.csv", "id\n5\n")]
    exports = read_archive(table(spark, "file_name string, content string", files))
    assert collect_sorted_rows(exports.records(), "id", "description") == [
        ("1", "two\nlines"),
        ("5", None),
    ]
    actual = collect_sorted_rows(
        exports.report(), "file_name", "row_count", "unclosed_quote_in_record"
    )
    assert actual == [("a.csv", 1, 2), ("b.csv", 0, 0), ("c.csv", 1, None)]


def test_special_character_file_names_round_trip_and_other_files_are_ignored(
    spark, tmp_path
):
    templates = [
        "_{}.csv",
        ".{}.csv",
        "{} 10:30.csv",
        "%%{} 5%+é.csv",
        "old/{}.csv",
        "{} [1].csv",
    ]
    names = [template.format("police_violation_anonymized") for template in templates]
    files = [(name, "id\n1\n") for name in [*names, ".DS_Store", "../notes"]]
    archive_df = table(spark, "file_name string, content string", files)
    archive_df.write.parquet(str(tmp_path / "export_files.parquet"))
    actual = collect_sorted_rows(
        queries.read_csv_exports(spark, str(tmp_path)), "file_name", "id"
    )
    assert actual == sorted((name, "1") for name in names)


def test_folder_without_exports_raises(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id\n1\n")
    with pytest.raises(FileNotFoundError, match="police"):
        read_exports(spark, str(tmp_path))


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive_df = table(
        spark, "file_name string, content string", [("../escape.csv", "id\n")]
    )
    with pytest.raises(Exception, match="cannot be the name"):
        unpack_archive(archive_df, str(tmp_path / "drop"))
    assert not (tmp_path / "escape.csv").exists()


@pytest.mark.parametrize("kind", ["parquet", "csv", "json"])
def test_outputs_round_trip_and_overwrite_existing_data(spark, tmp_path, kind):
    timestamp = datetime(2025, 3, 9, 10, 0, 0, 123456, timezone.utc)
    rows = [(1, ' a,"b"\n', 0.1 + 0.2, timestamp), (2, None, None, None)]
    df = table(spark, "n int, text string, share double, at timestamp", rows)
    path = str(tmp_path / "out")
    formats.save(spark.range(5), path, kind)
    formats.save(df, path, kind)
    assert formats.load(spark, path, kind).dtypes == df.dtypes
    assert collect_sorted_rows(formats.load(spark, path, kind)) == collect_sorted_rows(
        df
    )


def test_partially_written_output_is_treated_as_missing(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "out"))
    with pytest.raises(formats.MissingOutputError, match="out"):
        formats.load(spark, str(tmp_path / "out"))


def test_multiline_json_document_is_read_as_one_row(spark, tmp_path):
    (tmp_path / "stats.json").write_text('{\n  "top_k": 30,\n  "gain": null\n}')
    document_df = formats.read_json_document(
        spark, str(tmp_path / "stats.json"), "top_k int, gain double"
    )
    assert collect_sorted_rows(document_df) == [(30, None)]


def make_key_value_df(spark, *rows):
    return table(spark, "key string, value int", rows)


def test_layers_upsert_by_key_and_survive_compaction(spark, tmp_path):
    layered_table = LayeredTable(spark, str(tmp_path), ["key"])
    layered_table.write(make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    layered_table.write(make_key_value_df(spark, ("a", 2), (None, 2)))
    layered_table.write(make_key_value_df(spark))
    assert collect_sorted_rows(layered_table.read()) == [(None, 2), ("a", 2), ("b", 1)]
    layered_table.compact()
    layered_table.write(make_key_value_df(spark, ("a", 3), ("c", 3)))
    assert collect_sorted_rows(layered_table.read()) == [
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 3),
    ]
    assert collect_sorted_rows(layered_table.read(through=0)) == [
        (None, 1),
        ("a", 1),
        ("b", 1),
    ]
    assert collect_sorted_rows(
        layered_table.lookup(make_key_value_df(spark, ("a", 0), (None, 0), ("z", 0)))
    ) == [
        (None, 2),
        ("a", 3),
    ]


def test_uncommitted_layer_is_ignored_and_committed_layer_is_immutable(spark, tmp_path):
    layered_table = LayeredTable(spark, str(tmp_path))
    layered_table.write(make_key_value_df(spark, ("a", 1)), 0)
    make_key_value_df(spark, ("interrupted", 0)).write.parquet(
        str(tmp_path / "layer=1" / "attempt=0")
    )
    assert collect_sorted_rows(layered_table.read()) == [("a", 1)]
    layered_table.write(make_key_value_df(spark, ("a", 2)), 1)
    layered_table.write(make_key_value_df(spark, ("repeated", 0)), 1)
    assert collect_sorted_rows(layered_table.read()) == [("a", 1), ("a", 2)]


def test_table_resumes_from_snapshot_after_layers_expire(spark, tmp_path):
    original_table = LayeredTable(spark, str(tmp_path / "whole"))
    for value in (0, 1):
        original_table.write(make_key_value_df(spark, ("a", value)))
    original_table.compact()
    shutil.copytree(
        tmp_path / "whole" / "_snapshots", tmp_path / "expired" / "_snapshots"
    )
    restored_table = LayeredTable(spark, str(tmp_path / "expired"))
    restored_table.write(make_key_value_df(spark, ("repeated", 1)), 1)
    restored_table.write(make_key_value_df(spark, ("a", 2)))
    assert collect_sorted_rows(restored_table.read()) == [("a", 0), ("a", 1), ("a", 2)]
    assert collect_sorted_rows(restored_table.added(2, 3)) == []
