"""Group near-duplicate documents by 64-bit SimHash (Charikar, 2002).

Fingerprints are deduplicated first, then split into bit segments. Two fingerprints within the
Hamming radius differ in at most that many segments, so they share a bucket keyed by some
combination of segments (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling",
2007). Fingerprints in a bucket are compared by bit slicing, and skewed buckets are split into tiles
spread across tasks. Each task emits a spanning forest instead of all matching pairs. No match is
missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from kerbscope.llm.arrays import find_run_offsets
from kerbscope.llm.batches import map_texts
from kerbscope.llm.bit_planes import find_close_pairs
from kerbscope.llm.inputs import ROW_KEY, restore_original_columns, normalize_documents
from kerbscope.operators.components import connected_components, label_components
from kerbscope.operators.frames import (
    aggregate,
    assign,
    first_per_key,
    materialise,
    row_count,
)
from kerbscope.operators.joins import lookup_join
from kerbscope.session import parallelism, task_rows

_TARGET_BUCKET_SIZE = 1024
_MAX_HASH_TABLES = 64


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash parameters: words per shingle, maximum Hamming distance of a match, and hash seed.

    ``tile`` is the size above which a bucket is split. It never changes the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile: int = 8192

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.tile) < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "Shingles and tiles cannot be empty, and the radius must be 0 to 63."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
        ``shingle_words`` forms a single shingle, and a text with no words returns 0.
        """
        words = text.lower().split()
        shifted = (
            islice(words, skip, None)
            for skip in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return np.packbits(majority, bitorder="little").view("<i8").item()


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    of its ids are null. Null and empty texts have fingerprint 0 and are matched like any other.
    Long texts are not truncated, and a tied vote gives a 0 bit. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    hashed = _compute_fingerprints(docs, config)
    return lookup_join(
        hashed, _select_representatives(hashed, config), ["print"], "left"
    ).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(print), 16, '0')) AS fingerprint",
        "coalesce(keeper, key).doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Null ids sort last. Ties on id are broken by a hash of the text; if that also ties, an arbitrary
    one of the tied rows is kept.
    """
    hashed = _compute_fingerprints(docs, config)
    members = lookup_join(hashed, _select_representatives(hashed, config), ["print"])
    keep_flags = aggregate(
        members, ["key"], stays="any(key = keeper)", copies="count(*)"
    )
    keep_flags = materialise(keep_flags.where("NOT stays OR copies > 1").drop("copies"))
    flagged = lookup_join(
        assign(normalize_documents(docs), key=ROW_KEY), keep_flags, ["key"], "left"
    )
    deduped = flagged.where("stays IS NULL")
    if not keep_flags.where("stays").isEmpty():
        deduped = deduped.unionByName(
            first_per_key(flagged.where("stays"), ["key"], ["key"])
        )
    return restore_original_columns(deduped, docs)


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``src``-``dst`` edges between distinct ``print`` values.

    The edges have the same connected components as the full set of pairs within the radius.
    """
    spark = fingerprints.sparkSession
    radius = config.radius
    masks = bucket_masks(radius, row_count(fingerprints))
    bucket_keys = ", ".join(f"xxhash64({mask}L, print & {mask}L)" for mask in masks)
    members = fingerprints.selectExpr(
        "print", f"explode(array({bucket_keys})) AS bucket"
    )
    bucket_sizes = aggregate(
        members, ["bucket"], strips=f"ceil(count(*) / {config.tile})"
    )
    skewed = materialise(bucket_sizes.where("strips > 1"))
    replicated_rows = (
        aggregate(skewed, n="coalesce(sum(strips * strips), 0)").first().n * config.tile
    )

    # Hash each bucket into strips. Each pair of strips, including self-pairs, forms one tile.
    members = lookup_join(members, skewed, ["bucket"], "left").fillna({"strips": 1})
    members = assign(members, strip="pmod(xxhash64(print), strips)")
    tiled = assign(members, other="explode(sequence(0, strips - 1))").selectExpr(
        "bucket",
        "least(strip, other) * strips + greatest(strip, other) AS tile",
        "int(sign(strip - other)) AS side",
        "print",
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            columns = (
                column.to_numpy() for column in pa.Table.from_batches(non_empty).columns
            )
            yield _spanning_forest(*columns, radius)

    num_rows = row_count(fingerprints) * len(masks) + replicated_rows
    num_partitions = max(
        math.ceil(num_rows / max(task_rows(spark), config.tile)), parallelism(spark)
    )
    tiled = tiled.repartition(num_partitions, "bucket", "tile")
    tiled = tiled.sortWithinPartitions("bucket", "tile", "side")
    return tiled.mapInArrow(build_edges, "src bigint, dst bigint").distinct()


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = map(
                config.fingerprint, batch["text"].cast(pa.large_binary()).to_pylist()
            )
            yield pa.record_batch(
                {"key": batch["key"], "print": pa.array(fingerprints, pa.int64())}
            )

    keyed = normalize_documents(docs).selectExpr(f"{ROW_KEY} AS key", "text")
    return materialise(
        map_texts(keyed, hash_batches, f"key {dict(keyed.dtypes)['key']}, print bigint")
    )


def _select_representatives(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Map each ``print`` in a multi-row group to that group's smallest row key, null ids last."""
    min_key = "min(struct(key.doc_id IS NULL AS lacks_id, key))"
    distinct = materialise(
        aggregate(fingerprints, ["print"], first=min_key, copies="count(*)")
    )
    labels = connected_components(link_fingerprints(distinct, config))
    labelled = lookup_join(
        distinct, labels.withColumnRenamed("node", "print"), ["print"], "left"
    )
    grouped = labelled.where("copies > 1 OR component IS NOT NULL")
    grouped = assign(grouped, component="coalesce(component, print)")
    representatives = aggregate(grouped, ["component"], keeper="min(first).key")
    return lookup_join(grouped, representatives, ["component"]).select(
        "print", "keeper"
    )


def bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under one.

    More segments mean more masks but longer keys, which keeps buckets small in a larger corpus.
    """
    num_segments = radius + 1
    while (
        num_fingerprints >> (64 * (num_segments - radius) // num_segments)
        > _TARGET_BUCKET_SIZE
        and math.comb(num_segments + 1, radius) <= _MAX_HASH_TABLES
    ):
        num_segments += 1
    boundaries = [
        1 << (64 * segment // num_segments) for segment in range(num_segments + 1)
    ]
    segment_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = map(sum, combinations(segment_masks, num_segments - radius))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _spanning_forest(
    bucket: np.ndarray,
    tile: np.ndarray,
    side: np.ndarray,
    fingerprints: np.ndarray,
    radius: int,
) -> pa.RecordBatch:
    """Build a spanning forest of the matches within sorted tiles.

    Side -1 rows are compared with side 1 rows, and side 0 rows with later rows of the same side.
    """
    tile_stop, side_stop = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            find_run_offsets(bucket, tile),
            find_run_offsets(bucket, tile, side),
        )
    )
    root = np.arange(len(fingerprints))
    starts = np.where(side == 0, root + 1, side_stop)
    for left, right in find_close_pairs(fingerprints, starts, tile_stop, radius):
        if len(left):
            root = label_components(len(root), root[left], root[right])[root]
    has_edge = fingerprints != fingerprints[root]
    return pa.record_batch(
        {"src": fingerprints[has_edge], "dst": fingerprints[root][has_edge]}
    )
