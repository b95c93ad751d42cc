"""Tests for reading CSV files across block sizes and compression formats. All data is synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import lzma
import uuid
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbscope import cli
from kerbscope.sources import csv_blocks
from kerbscope.sources.compression import CorruptArchiveError
from kerbscope.sources.csv_exports import read_exports
from kerbscope.sources.files import is_supported_path
from kerbscope.sources.run_folder import RunFolder
from tests.helpers import collect_sorted_rows

EXPORT_BYTES = '\N{BYTE ORDER MARK}id,description\r\n1,"two\nlines"\r\n2,é\r\n'.encode()


def zipped(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("folder")
        for i, content in enumerate(members):
            archive.writestr(f"folder/{i}.txt", content)
    return buffer.getvalue()


COMPRESSORS = {
    ".zip": zipped,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".xz": lzma.compress,
}


def as_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().encode()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.text('a,"\n\ré', max_size=8), max_size=3), max_size=8),
    st.sampled_from([b"", b'"left open\nx,y\n']),
    st.integers(1, 40),
    st.integers(1, 9),
)
def test_complete_records_are_read_once_for_any_block_size(
    rows, unclosed_tail, block_size, read_size
):
    content = b"\xef\xbb\xbf" + b"".join(map(as_record, rows)) + unclosed_tail
    expected = [as_record(fields)[:-1] for fields in rows if fields]
    stream = io.BytesIO(content)
    actual = []
    in_quotes = False
    records_started = 0
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_blocks, "_FIRST_READ", read_size)
        patch.setattr(csv_blocks, "_LARGEST_READ", 2 * read_size)
        for start in range(0, len(content), block_size):
            toggles_quote_state, *counts = csv_blocks.survey(
                stream, start, start + block_size
            )
            if records_to_read := min(counts[in_quotes], len(expected) - len(actual)):
                for batch in csv_blocks.read_records(
                    stream, start, in_quotes, records_to_read
                ):
                    actual += batch.to_pylist()
            in_quotes, records_started = (
                in_quotes != toggles_quote_state,
                records_started + counts[in_quotes],
            )
        assert csv_blocks.first_record(stream) == next(iter(expected), None)
    assert actual == expected
    assert (in_quotes, records_started) == (
        bool(unclosed_tail),
        len(expected) + bool(unclosed_tail),
    )


def test_multiline_record_spanning_blocks_is_read_intact(spark, tmp_path):
    description = 'a "line",\n' * 200_000
    rows = [
        ("id", "description"),
        ("1", "short"),
        ("2", description),
        ("3", "x", "surplus"),
        ("4", "end"),
    ]
    (tmp_path / "a.csv").write_bytes(
        b"".join(map(as_record, rows)) + b'5,"' + b"open\n" * 200_000
    )
    exports = read_exports(spark, str(tmp_path / "a.csv"), block_bytes=500_000)
    actual = collect_sorted_rows(exports.records(), "record_no", "description")
    assert actual == [(1, "short"), (2, description), (4, "end")]
    report_df = exports.report()
    metric_columns = ("row_count", "overlong_records", "unclosed_quote_in_record")
    assert collect_sorted_rows(report_df, *metric_columns) == [(3, 1, 5)]
    assert collect_sorted_rows(exports.overlong(report_df)) == [
        ("a.csv", 3, ["3", "x", "surplus"])
    ]


def test_records_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(EXPORT_BYTES)
    records_df = read_exports(spark, str(tmp_path / "a.csv"), block_bytes=20).records()
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    downstream_plan = plan.partition("MapInArrow")[0]
    assert (
        "Exchange" not in downstream_plan
        and downstream_plan.count("regexp_extract_all") == 1
    )


def test_compression_only_affects_stored_name(spark, tmp_path):
    files = {"plain.csv": EXPORT_BYTES, "empty.csv.gz": gzip.compress(b"")}
    files |= {
        f"{ext[1:]}.csv{ext}": compress(EXPORT_BYTES)
        for ext, compress in COMPRESSORS.items()
    }
    for name, content in {
        **files,
        "notes.txt.gz": b"",
        ".upload.csv": EXPORT_BYTES,
    }.items():
        (tmp_path / name).write_bytes(content)
    exports = read_exports(spark, str(tmp_path), "*.csv", block_bytes=100)
    assert collect_sorted_rows(
        exports.records(), "file_name", "stored_name", "id", "description"
    ) == sorted(
        (name.partition(".")[0] + ".csv", name, *record)
        for name in set(files) - {"empty.csv.gz"}
        for record in [("1", "two\nlines"), ("2", "é")]
    )
    assert collect_sorted_rows(exports.report(), "stored_name") == sorted(
        (name,) for name in files
    )


@pytest.mark.parametrize(
    ("ending", "content"),
    [
        *(
            (ext, compress(EXPORT_BYTES * 99)[:-9])
            for ext, compress in COMPRESSORS.items()
        ),
        (".gz", EXPORT_BYTES),
        (".zip", zipped()),
        (".zip", zipped(EXPORT_BYTES, EXPORT_BYTES)),
    ],
    ids=[*COMPRESSORS, "not packed", "no member", "two members"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, ending, content):
    (tmp_path / "good.csv").write_bytes(EXPORT_BYTES)
    (tmp_path / f"spoilt.csv{ending}").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match=f"spoilt.csv{ending}"):
        read_exports(spark, str(tmp_path), "*.csv")


def test_cleaning_accepts_single_zip_with_any_name(spark, tmp_path):
    csv_bytes = b"id,latitude,longitude,violation_type\nT1,13,77.5,NO PARKING"
    (tmp_path / "march.zip").write_bytes(zipped(csv_bytes))
    cli.main(
        ["cleaning", str(tmp_path / "out"), "--csv", str(tmp_path / "march.zip")], spark
    )
    events_df = RunFolder(spark, str(tmp_path / "out")).load("events")
    assert collect_sorted_rows(events_df, "id", "stored_name") == [("T1", "march.zip")]


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path`` that only this application's Hadoop config resolves."""
    mount_table = f"m{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./drop"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    assert is_supported_path(tmp_path.as_uri()) and not is_supported_path(
        f"viewfs://{mount_table}/drop"
    )
    return f"viewfs://{mount_table}/drop"


def test_hadoop_only_filesystem_matches_local_read(
    spark, tmp_path, mounted, either_plan
):
    files = {
        "plain.csv": EXPORT_BYTES,
        "100% a+b [é].csv": b'id,description\n1,x,surplus\n2,y\n3,"open\n',
        "empty.csv": b"",
        "notes.txt": EXPORT_BYTES,
        **{
            f"{ext[1:]}.csv{ext}": compress(EXPORT_BYTES)
            for ext, compress in COMPRESSORS.items()
        },
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    whole_file_exports, block_exports = (
        read_exports(spark, path, "*.csv", 20) for path in (mounted, str(tmp_path))
    )
    for method, expected_count in (("records", 11), ("overlong", 1), ("report", 7)):
        actual, expected = (
            collect_sorted_rows(getattr(exports, method)())
            for exports in (whole_file_exports, block_exports)
        )
        assert actual == expected and len(actual) == expected_count


def test_hadoop_only_filesystem_supports_cleaning_and_reports_errors(
    spark, tmp_path, mounted
):
    csv_bytes = b"id,latitude,longitude,violation_type\nT1,13,77.5,NO PARKING\nT2,13,77.5,x,surplus"
    (tmp_path / "march.zip").write_bytes(zipped(csv_bytes))
    (tmp_path / "spoilt.csv.gz").write_bytes(csv_bytes)
    cli.main(
        ["cleaning", str(tmp_path / "out"), "--csv", f"{mounted}/march.zip"], spark
    )
    run = RunFolder(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(run.load("events"), "id", "stored_name") == [
        ("T1", "march.zip")
    ]
    assert collect_sorted_rows(run.load("overlong_records"), "record_no") == [(2,)]
    with pytest.raises(CorruptArchiveError, match="spoilt.csv.gz"):
        read_exports(spark, mounted, "*.csv")
    with pytest.raises(FileNotFoundError):
        read_exports(spark, f"{mounted}/absent")
