"""Send texts to Python workers in Arrow batches of a few megabytes.

Spark's default Arrow batches hold up to 64 MB. Each is copied several times off-heap and once more
in the Python worker, so long texts can push an executor past its memory overhead limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbscope.llm.arrays import split_by_weight

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Target bytes of text per batch. The arrays derived from it use about 20 times as much memory.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def map_texts(
    frame: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` on batches of about ``SLICE_BYTES`` of ``text``, which must be non-null.

    Texts are never split, so a batch can exceed that size by up to one row. Batches are never empty.
    """
    limit_arrow_batch_size(frame.sparkSession)
    return frame.mapInArrow(lambda batches: function(_slice_batches(batches)), schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to ``SLICE_BYTES`` unless it is already configured."""
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, str(SLICE_BYTES))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[start:stop]
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()
