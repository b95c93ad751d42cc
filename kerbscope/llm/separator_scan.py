"""Count tokens per document in flat token files that have no index.

Each file is an array of ids of one integer type, with an end-of-document id after each document.
Tasks search fixed-size blocks for that id, so one huge file parallelises as well as many small
ones. A prefix scan over the blocks then numbers the documents and merges those that span blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbscope.llm.inputs import with_normalized_inputs
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.ordering import order_groups
from kerbscope.session import parallelism
from kerbscope.sources import storage
from kerbscope.sources.files import open_file

_BLOCKS_PER_TASK = 64


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` in bytes of the matching files in a folder."""
    reader = spark.read.format("binaryFile")
    reader = reader.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(storage.escape_glob(folder)).select("path", "length")


def count_document_tokens(
    files: DataFrame, end_id: int, id_type: str = "<u2", block_size: int = 1 << 22
) -> DataFrame:
    """Return ``path``, 0-based ``document``, ``start``, ``n_tokens`` and ``is_closed`` per document.

    ``files`` has a ``path`` and a ``length`` in bytes, ``id_type`` is a NumPy dtype, and
    ``block_size`` is measured in ids. The count excludes the end id, so two consecutive end ids
    produce a document of 0 tokens. Ids after a file's last end id form an unterminated document,
    and trailing bytes after its last complete id are ignored. Files are deduplicated by path. Empty
    files and rows with a null path or length produce no documents. Other columns are ignored.
    """
    block_ends = materialise(
        _find_document_ends(files, end_id, np.dtype(id_type), block_size)
    )
    num_blocks = row_count(block_ends)
    stats = block_ends.selectExpr(
        "path", "first", "size(ends) AS n", "element_at(ends, -1) AS last_end"
    )
    prefix_sums = order_groups(stats, ["path"], ["first"], num_blocks).running_sums(
        through="n"
    )
    block_offsets = prefix_sums.previous("earlier", ["last_end"]).result()
    block_offsets = block_offsets.selectExpr(
        "path",
        "first",
        "through - n AS before",
        "coalesce(earlier.last_end, 0L) AS first_start",
    )
    boundaries = assign(
        lookup_join(block_ends, block_offsets, ["path", "first"], rows=num_blocks),
        starts="slice(array_prepend(ends, first_start), 1, size(ends))",
    )
    spans = boundaries.selectExpr(
        "*", "posexplode(arrays_zip(starts, ends)) AS (place, span)"
    )
    return assign(spans, is_closed="NOT (span.ends <=> open_end)").selectExpr(
        "path",
        "before + place AS document",
        "span.starts AS start",
        "span.ends - span.starts - int(is_closed) AS n_tokens",
        "is_closed",
    )


def _find_document_ends(
    files: DataFrame, end_id: int, id_type: np.dtype, block_size: int
) -> DataFrame:
    """Return the exclusive document end offsets, ``ends``, for each block that contains any."""
    id_bytes = id_type.itemsize
    if not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(f"The end id {end_id} cannot occur in files of {id_type}.")

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = block["path"]
            offset = block["first"]
            total_ids = block["total"]
            count = min(block_size, total_ids - offset)
            with open_file(path) as file:
                ids = np.frombuffer(
                    file.read_at(count * id_bytes, offset * id_bytes), id_type, count
                )
            is_end = ids == end_id
            is_unterminated = offset + count == total_ids and not is_end[-1]
            is_end[-1] |= is_unterminated
            if is_end.any():
                yield pa.record_batch(
                    {
                        "path": [path],
                        "first": [offset],
                        "ends": [offset + 1 + np.flatnonzero(is_end)],
                        "open_end": pa.array(
                            [total_ids if is_unterminated else None], pa.int64()
                        ),
                    }
                )

    valid_files = with_normalized_inputs(files, path="string", length="bigint")
    valid_files = valid_files.where(f"path != '' AND length >= {id_bytes}")
    totals = aggregate(valid_files, ["path"], total=f"max(length) div {id_bytes}")
    blocks = materialise(
        assign(totals, first=f"explode(sequence(0, total - 1, {block_size}))")
    )
    num_partitions = max(
        row_count(blocks) // _BLOCKS_PER_TASK, parallelism(files.sparkSession)
    )
    schema = "path string, first bigint, ends array<bigint>, open_end bigint"
    return blocks.repartition(num_partitions, "path", "first").mapInArrow(
        scan_blocks, schema
    )
