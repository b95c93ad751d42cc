"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Spark hash-partitions the pieces into shards, and each shard streams through a
packer with a fixed number of open bins (Csirik and Johnson, "Bounded space on-line bin packing:
best is better than first", 1991). Token ids are stored in binary columns as little-endian unsigned
32-bit integers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbscope.llm.arrays import to_binary_array, offsets_from_lengths, concat_ranges
from kerbscope.llm.batches import map_texts
from kerbscope.llm.inputs import select_document_texts
from kerbscope.llm.tokenizing import Vocabulary
from kerbscope.operators.frames import aggregate, assign, row_count


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length in tokens, end-of-document token id, and open bins and documents per shard."""

    capacity: int = 1024
    end_id: int = 2
    open_bins: int = 4096
    shard_documents: int = 16_384

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.shard_documents) < 1:
            raise ValueError("The capacity, open bins and shard size must be positive.")


class BestFitPacker:
    """Online packer that assigns each item to the open bin where it leaves the least free space.

    Bit ``n`` of a bitset is set if some open bin has ``n`` free tokens. Finding the best fit, or
    the fullest bin to close when too many are open, is therefore a lowest-set-bit lookup. Ties
    between equally full bins go to the most recently used one.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._free_sizes = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._bins_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}."
            )
        if self._free_sizes >> length:
            bin_id, free = self._take(length)
        else:
            if not self._vacancies:
                self._take(0)
            bin_id, free = self._bins_made, self._capacity
            self._bins_made += 1
        if remaining := free - length:
            self._bins_by_free[remaining].append(bin_id)
            self._free_sizes |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free

    def _take(self, min_free: int) -> tuple[int, int]:
        """Pop the fullest bin with at least ``min_free`` free tokens; return its id and free space."""
        candidates = self._free_sizes >> min_free
        free = min_free + (candidates & -candidates).bit_length() - 1
        bin_id = self._bins_by_free[free].pop()
        if not self._bins_by_free[free]:
            self._free_sizes ^= 1 << free
        self._vacancies += 1
        return bin_id, free


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split documents with ``cut_into_pieces`` and assign each piece a ``sequence_id`` and ``offset``."""
    return pack_pieces(
        cut_into_pieces(docs, vocabulary, config), row_count(docs), config
    )


def cut_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and split them into pieces that each fit in one sequence.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, ``length``
    and ``token_ids``. The first piece of a long document holds the remainder, and every other piece
    fills a sequence. A null or empty text yields one piece containing only the end id. Rows with
    null or duplicate ids are included, other columns are ignored, and empty input returns no rows.
    """
    capacity = config.capacity

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            token_ids, doc_offsets = encoder.encode(batch["text"], config.end_id)
            token_counts = np.diff(doc_offsets)
            piece_counts = -(-token_counts // capacity)
            doc_index = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            stop = (
                token_counts[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "token_ids": to_binary_array(
                        token_ids, offsets_from_lengths(length)
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_texts(select_document_texts(docs), split_batches, schema)


def pack_pieces(
    pieces: DataFrame, num_docs: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of ``num_docs`` documents.

    Only ``doc_id``, ``piece`` and ``length`` are required, so packing can be planned without
    shuffling token ids. Other columns are passed through and used as tiebreakers, so the result is
    independent of input order and partitioning.
    """
    num_shards = max(1, math.ceil(num_docs / config.shard_documents))
    # Packing in waves of about open_bins pieces, longest first, reduces padding roughly tenfold.
    num_waves = max(1, math.ceil(num_docs / num_shards / config.open_bins))
    pieces = pieces.drop("sequence_id", "offset")
    hash_expr = "xxhash64(doc_id, piece, length)"
    # The two new columns hold the shard and wave ids until the packer overwrites them.
    sharded_df = assign(
        pieces,
        sequence_id=f"pmod({hash_expr}, {num_shards})",
        offset=f"pmod({hash_expr} >> 32, {num_waves})",
    )
    sorted_df = sharded_df.repartitionById(
        num_shards, sharded_df.sequence_id.cast("int")
    ).sortWithinPartitions(
        "offset", sharded_df.length.desc(), *range(1, len(pieces.columns) + 1)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(config.capacity, config.open_bins)
        for batch in filter(len, batches):
            bin_ids, offsets = np.array(
                [*map(packer.place, batch["length"].to_pylist())]
            ).T
            sequence_ids = pa.array(
                bin_ids * num_shards + batch["sequence_id"].to_numpy()
            )
            yield pa.record_batch(
                [*batch.columns[:-2], sequence_ids, pa.array(offsets)], batch.schema
            )

    return sorted_df.mapInArrow(pack_partition, sorted_df.schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``doc_ids`` and their start ``offsets``."""
    grouped_df = aggregate(
        packed_df,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, token_ids)))",
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts.token_ids, X'', (so_far, ids) -> concat(so_far, ids)) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
