"""Pack the word hashes of whole documents into size-bounded blocks, one row per block."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbscope.llm.arrays import (
    to_list_array,
    concat_ranges,
    find_run_offsets,
    split_by_weight,
)

BLOCK_SCHEMA = "doc_ids array<bigint>, lengths array<int>, n_words bigint, words binary"

# The odd multiplier of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def build_word_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack ``doc_id`` and ``words`` rows into balanced blocks of up to about ``block_size`` words."""
    for batch in _coalesce_batches(batches, block_size):
        lengths = pc.list_value_length(batch["words"]).to_numpy()
        total = int(lengths.sum()) + 1
        for start, stop in split_by_weight(
            lengths, -(-total // -(-total // block_size))
        ):
            words = batch["words"][start:stop].flatten().to_numpy()
            offsets = np.array([0, stop - start])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(batch["doc_id"][start:stop], offsets),
                    "lengths": to_list_array(lengths[start:stop], offsets),
                    "n_words": [len(words)],
                    "words": [pa.Codec("zstd", 3).compress(words, asbytes=True)],
                }
            )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that the session's batch size does not limit the block size."""
    buffer, buffered_words = [], 0
    for batch in filter(len, batches):
        batch_words = len(batch["words"].flatten()) + len(batch)
        if buffer and buffered_words + batch_words > max_words:
            yield pa.concat_batches(buffer)
            buffer, buffered_words = [], 0
        if batch_words > max_words:
            yield batch
        else:
            buffer.append(batch)
            buffered_words += batch_words
    if buffer:
        yield pa.concat_batches(buffer)


def hash_range(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Return each hash's index among ``num_ranges`` equal-width, ascending ranges."""
    return ((hashes >> 32) + (1 << 31)) * num_ranges >> 32


class WordBlock:
    """A decoded block. ``document`` and ``position`` give each word's document index and offset.

    ``grams`` holds the hashes of all n-grams up to ``order``, sorted by length and then position.
    The hash is 0 where a word has too few preceding words to end an n-gram.
    """

    def __init__(self, row: pa.RecordBatch, order: int) -> None:
        self.doc_ids = row["doc_ids"].flatten()
        self.lengths = row["lengths"].flatten().to_numpy().astype(np.int64)
        self.document = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )
        self.position = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self._has_gram = self.position >= np.arange(order)[:, None]

        data = pa.decompress(
            row["words"][0].as_buffer(), 8 * len(self.position), "zstd"
        )
        hashes = np.tile(np.frombuffer(data, np.uint64), (order, 1))
        for shorter, longer in zip(hashes, hashes[1:]):
            longer[1:] += (shorter[:-1] ^ shorter[:-1] >> 29) * _HASH_MULTIPLIER
        self.grams = (hashes * self._has_gram).ravel().view(np.int64)

    def corpus_counts(
        self, lookup_counts: Callable[[np.ndarray], np.ndarray], leave_one_out: bool
    ) -> np.ndarray:
        """Return the count of the n-gram ending at each word, indexed by order and word.

        The count is 0 where no n-gram ends. ``lookup_counts`` maps sorted distinct hashes to their
        counts. With ``leave_one_out``, occurrences in the word's own document are subtracted.
        """
        sort_indices = _stable_argsort(self.grams)
        sorted_grams = self.grams[sort_indices]
        offsets = find_run_offsets(sorted_grams)
        counts = np.repeat(lookup_counts(sorted_grams[offsets[:-1]]), np.diff(offsets))
        if leave_one_out:
            # The stable sort keeps repeated n-grams from the same document adjacent.
            doc_counts = np.diff(
                find_run_offsets(
                    sorted_grams, self.document.take(sort_indices, mode="wrap")
                )
            )
            counts = np.maximum(counts - np.repeat(doc_counts, doc_counts), 0)
        counts_by_position = np.empty_like(counts)
        counts_by_position[sort_indices] = counts
        return counts_by_position.reshape(self._has_gram.shape) * self._has_gram


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. A presort with the index in the low bits does most of the work."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    indices = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return indices[np.argsort(hashes[indices], kind="stable")]
