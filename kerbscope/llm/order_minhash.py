"""Order MinHash fingerprints, whose similarity tracks the edit distance between two texts.

Plain MinHash treats a text as a set of k-mers, so it cannot detect reordered or repeated
paragraphs. Order MinHash tags every k-mer with its occurrence number, making it sensitive to
repeats. Each hash function selects the few smallest tagged k-mers and hashes them as a tuple in
text order, making it sensitive to order as well (Marçais et al., "Locality-sensitive hashing
for the edit distance", 2019).

A fingerprint depends only on its own text, so computing it requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbscope.llm.arrays import find_run_offsets
from kerbscope.llm.batches import limit_arrow_batch_size
from kerbscope.llm.inputs import select_document_texts, with_normalized_inputs
from kerbscope.operators.frames import aggregate, assign
from kerbscope.operators.joins import lookup_join

# Number of hex digits per tuple hash.
_DIGITS = 8

# Number of hash values ranked per batch, small enough to fit in the CPU cache.
_RANK_BATCH_SIZE = 1 << 17

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# One past the largest Unicode code point.
_PADDING_CODE_POINT = 0x110000


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints a text as ``tuples`` hashes, each of ``selected`` k-mers of ``k`` code points.

    If two texts share a fraction J of their occurrence-tagged k-mers, in the same order, their
    similarity is about J ** ``selected``, with a standard error of at most 0.5 / sqrt(``tuples``).
    Fingerprints are only comparable if all four parameters match.
    """

    k: int = 8
    selected: int = 2
    tuples: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.selected, self.tuples) < 1 or not 0 <= self.seed < 2**32:
            raise ValueError(
                "The sizes must be positive, and the seed must fit 32 bits."
            )

    def fingerprint(self, text: str | None) -> str:
        """Return the concatenated tuple hashes of a text as a hex string."""
        kmers = self.kmers(text or "")
        hashes = self.multipliers.astype(np.uint64)
        for selected_kmers in kmers[self.smallest(numbered(kmers))].T:
            hashes = mix64(hashes + selected_kmers)
        return (hashes >> 32).astype(">u4").tobytes().hex()

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per tuple, each defining a permutation of the 32-bit values."""
        counters = np.arange(1, self.tuples + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        return (mix64(counters * _GOLDEN_GAMMA) >> 32).astype(np.uint32) | 1

    def kmers(self, text: str) -> np.ndarray:
        """Return a text's k-mer hashes in order. Padding gives even an empty text enough k-mers."""
        left_pad = self.k - 1
        right_pad = max(self.k - 1, self.selected)
        code_points = np.full(
            left_pad + len(text) + right_pad, _PADDING_CODE_POINT, dtype=np.uint64
        )
        code_points[left_pad:-right_pad] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
        hashes = np.zeros(len(text) + right_pad, dtype=np.uint64)
        for offset in range(self.k):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _GOLDEN_GAMMA
        return mix64(hashes)

    def smallest(self, values: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the ``selected`` smallest values under each permutation."""
        indices = np.empty((self.tuples, self.selected), dtype=np.int64)
        batch_size = max(1, _RANK_BATCH_SIZE // len(values))
        for start in range(0, self.tuples, batch_size):
            ranks = self.multipliers[start : start + batch_size, None] * values
            for i in range(self.selected):
                min_indices = indices[start : start + batch_size, i] = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_indices] = 2**32 - 1
        return np.sort(indices)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on every input bit."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIER_1
    values = (values ^ values >> 27) * _MIX_MULTIPLIER_2
    return values ^ values >> 31


def numbered(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its number of prior occurrences."""
    # Sorting with the index packed into the low bits is several times faster than a stable argsort.
    index_mask = np.uint64((1 << len(kmers).bit_length()) - 1)
    sorted_keys = np.sort(kmers & ~index_mask | np.arange(len(kmers), dtype=np.uint64))
    order = (sorted_keys & index_mask).view(np.int64)
    run_offsets = find_run_offsets(kmers[order])
    prior_counts = np.empty_like(kmers)
    prior_counts[order] = np.arange(len(kmers)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    return (mix64(kmers + prior_counts * _GOLDEN_GAMMA) >> 32).astype(np.uint32)


def with_fingerprints(
    df: DataFrame, hasher: OrderMinHash = OrderMinHash(), /, **text_exprs: str
) -> DataFrame:
    """Add a fingerprint column for each named text expression. Null is treated as empty."""

    @F.arrow_udf("string")
    def fingerprints(batch: pa.Array) -> pa.Array:
        return pa.array(
            [hasher.fingerprint(text.as_py()) for text in batch], pa.string()
        )

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumns(
        {name: fingerprints(F.expr(expr)) for name, expr in text_exprs.items()}
    )


def fingerprint_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of matching tuples in two fingerprints; null if either is null."""
    starts = f"sequence(1, octet_length({left}), {_DIGITS})"
    is_match = " = ".join(
        f"substring(binary({side}), at, {_DIGITS})" for side in (left, right)
    )
    match_ratio = (
        f"size(filter({starts}, at -> {is_match})) * {_DIGITS}D / octet_length({left})"
    )
    return f"IF({left} IS NULL OR {right} IS NULL, NULL, {match_ratio})"


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and the ``fingerprint`` of the full text for each row.

    Identical texts get identical fingerprints; case and whitespace are significant. A null text is
    fingerprinted as an empty string. Memory use is proportional to text length. When k-mer hashes
    tie, the earlier k-mer is selected. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    fingerprint_df = with_fingerprints(
        select_document_texts(docs), hasher, fingerprint="text"
    )
    return fingerprint_df.selectExpr(
        "doc_id", "bigint(length(text)) AS n_chars", "fingerprint"
    )


def compare_revisions(
    docs: DataFrame, previous: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Run ``fingerprint_documents`` and add ``likeness``, the similarity to each id's prior result.

    This compares a new crawl with the previous one without storing the old texts. The similarity is
    null for null or new ids. If an id has several previous fingerprints, the smallest is used. A
    previous fingerprint with a different number of tuples fails the job, since it would make an
    unchanged text look edited.
    """
    previous_df = with_normalized_inputs(
        previous, doc_id="bigint", fingerprint="string"
    )
    error_expr = (
        f"raise_error('An earlier fingerprint does not have {hasher.tuples} tuples.')"
    )
    validated_expr = f"IF(octet_length(fingerprint) != {_DIGITS * hasher.tuples}, {error_expr}, fingerprint)"
    previous_df = aggregate(previous_df, ["doc_id"], before=f"min({validated_expr})")
    joined_df = lookup_join(
        fingerprint_documents(docs, hasher), previous_df, ["doc_id"], "left", weight=8
    )
    return assign(
        joined_df, likeness=fingerprint_similarity("fingerprint", "before")
    ).drop("before")
