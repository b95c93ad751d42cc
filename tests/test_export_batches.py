"""Exports stored in a table are sent to Python workers in Arrow batches of a few megabytes."""

from __future__ import annotations

from kerbscope.session import session_conf
from kerbscope.sources.csv_exports import read_archive, unpack_archive
from tests.helpers import collect_sorted_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
FILES, FILE_BYTES = 40, 250_000


def test_large_archive_is_validated_and_unpacked_in_small_batches(spark, tmp_path):
    def enforce_max_batch_size(batches):
        for batch in batches:
            if batch.nbytes > 3_000_000:
                raise MemoryError(f"A worker was sent {batch.nbytes} bytes at once.")
            yield batch

    files_df = spark.range(FILES, numPartitions=1).selectExpr(
        "concat(id, '.csv') AS file_name",
        f"concat('id,description\\n', id, ',', repeat('x', {FILE_BYTES})) AS content",
    )
    archive_df = files_df.mapInArrow(enforce_max_batch_size, files_df.schema)
    with session_conf(spark, {MAX_BATCH_BYTES_KEY: "1"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        assert (
            collect_sorted_rows(read_archive(archive_df).report(), "row_count")
            == [(1,)] * FILES
        )
        unpack_archive(archive_df, str(tmp_path))
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    assert len(list(tmp_path.glob("*.csv"))) == FILES
