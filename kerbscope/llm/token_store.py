"""Store a corpus as a folder of bit-packed token files, sorted by ascending ``doc_id``.

Each task attempt writes a uniquely named file, and Spark commits a manifest that lists the files
of the successful attempts. A lost executor or a speculative task therefore leaves at worst an
orphan file that is never read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbscope.llm.arrays import to_binary_array, split_by_weight
from kerbscope.llm.batches import map_texts
from kerbscope.llm.inputs import select_document_texts
from kerbscope.llm.token_format import TokenFile, TokenFileWriter, bits_per_token
from kerbscope.llm.tokenizing import Vocabulary
from kerbscope.operators.frames import assign, row_count
from kerbscope.operators.ordering import order_groups
from kerbscope.session import parallelism
from kerbscope.sources import formats, storage
from kerbscope.sources.files import create_file, open_file

_MANIFEST_SCHEMA = (
    "file_no int, file_name string, first_id bigint, last_id bigint, n_tokens bigint"
)
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int = 2,
    docs_per_file: int = 16_384,
    block_size: int = 65_536,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids at the minimum bit width.

    A null or empty text is stored as just the end id, and a long one spans multiple blocks of
    ``block_size`` ids. Null ids sort first, and rows with duplicate ids are all kept, ordered by a
    hash of their text. Other columns are ignored, and empty input produces an empty store. Fails
    if the folder already contains a store.
    """
    if block_size < 64 or block_size % 64:
        raise ValueError("A block must hold a multiple of 64 ids.")
    spark = docs.sparkSession
    storage.make_folder(spark, folder)
    folder = storage.qualify_path(spark, folder)
    bits = bits_per_token(max(vocabulary.size, end_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = (
            f"tokens-{first_batch['file_no'][0].as_py():07}-{uuid.uuid4().hex}.bin"
        )
        encoder = vocabulary.encoder()
        with create_file(f"{folder}/{file_name}") as stream:
            writer = TokenFileWriter(stream, bits, block_size)
            for batch in chain([first_batch], batches):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"], end_id))
            writer.finish()
        yield pa.record_batch(
            {
                "file_no": first_batch["file_no"][:1],
                "file_name": [file_name],
                "first_id": first_batch["doc_id"][:1],
                "last_id": batch["doc_id"][-1:],
                "n_tokens": [writer.n_tokens],
            }
        )

    num_files = max(math.ceil(row_count(docs) / docs_per_file), parallelism(spark))
    sort_keys = "doc_id", F.xxhash64("text")
    ordered = (
        select_document_texts(docs)
        .repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = map_texts(
        assign(ordered, file_no="spark_partition_id()"),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    formats.save(manifest, f"{folder}/manifest", replace=False)


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Token ids are returned as little-endian unsigned 32-bit integers. ``doc_id_range`` is an
    inclusive ``(min, max)`` filter on ``doc_id``; files and blocks outside it are not read.
    """
    folder = storage.qualify_path(spark, folder)
    manifest = formats.load(spark, f"{folder}/manifest")
    num_files = row_count(manifest)
    files = (
        order_groups(manifest, [], ["file_no"], num_files)
        .running_sums(through="n_tokens")
        .result()
    )
    if doc_id_range:
        min_id, max_id = doc_id_range
        files = files.where(
            f"last_id >= {min_id} AND coalesce(first_id <= {max_id}, true)"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            base_offset = entry["through"] - entry["n_tokens"]
            with open_file(f"{folder}/{entry['file_name']}") as file:
                yield from _documents(TokenFile(file), base_offset, doc_id_range)

    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return files.repartitionById(max(num_files, 1), "file_no").mapInArrow(
        read_partition, schema
    )


def _documents(
    file: TokenFile, base_offset: int, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids, offsets = file.doc_ids, file.bounds
    if doc_id_range:
        non_null_ids = pc.drop_null(doc_ids).to_numpy()
        range_start = doc_ids.null_count + np.searchsorted(
            non_null_ids, doc_id_range[0], "left"
        )
        range_stop = doc_ids.null_count + np.searchsorted(
            non_null_ids, doc_id_range[1], "right"
        )
        doc_ids = doc_ids[range_start:range_stop]
        offsets = offsets[range_start : range_stop + 1]
    for start, stop in split_by_weight(np.diff(offsets), _IDS_PER_BATCH):
        batch_offsets = offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": base_offset + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "token_ids": to_binary_array(
                    file.ids(batch_offsets[0], batch_offsets[-1]),
                    batch_offsets - batch_offsets[0],
                ),
            }
        )
