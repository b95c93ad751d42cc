"""Texts reach Python whole, but never many megabytes at once."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from kerbscope.llm.batches import (
    MAX_BATCH_BYTES_KEY,
    SLICE_BYTES,
    limit_arrow_batch_size,
    map_texts,
)

ROWS, ROW_BYTES = 100, 100_000


@pytest.fixture
def session(spark):
    return spark.newSession()


def collect_batch_sizes(session, map_fn, length_expr=str(ROW_BYTES), rows=ROWS):
    """Return the text size in bytes of each batch that ``map_fn`` passes to its UDF."""

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = session.range(0, rows, 1, 1).selectExpr(
        f"repeat('x', {length_expr}) AS text"
    )
    return [
        row.size for row in map_fn(texts_df, measure_batches, "size long").collect()
    ]


def test_arrow_batches_are_limited_to_slice_size(session):
    limit_arrow_batch_size(session)
    sizes = collect_batch_sizes(session, lambda df, *args: df.mapInArrow(*args))
    assert sum(sizes) == ROWS * ROW_BYTES
    assert max(sizes) < SLICE_BYTES + ROW_BYTES


def test_configured_batch_size_is_preserved_and_batches_are_sliced(session):
    session.conf.set(MAX_BATCH_BYTES_KEY, "64m")
    sizes = collect_batch_sizes(session, map_texts)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "64m"
    assert sum(sizes) == ROWS * ROW_BYTES
    assert max(sizes) < SLICE_BYTES + ROW_BYTES


def test_text_larger_than_slice_is_not_split(session):
    sizes = collect_batch_sizes(
        session, map_texts, f"IF(id = 0, {3 * SLICE_BYTES}, 1)", rows=3
    )
    assert sizes == [3 * SLICE_BYTES, 2]


def test_empty_input_yields_no_batches(session):
    assert collect_batch_sizes(session, map_texts, rows=0) == []
