"""A Merkle manifest: one hash that commits to a corpus, and a proof of it for every document.

Each source has a tree over its documents, and the sources' subroots are the leaves of one more.
Leaves are numbered by a prefix sum and cut into blocks that align with the tree, so a source of any
size is spread over the tasks. A task appends a block to a ``GrowingTree``. The blocks' roots are
then appended in the same way, tier by tier, until one is left.

A witness is about as long as a document, so none of a leaf is ever shuffled: the way up keeps only
the roots of blocks, and on the way down each block is appended again and given its own witness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from kerbscope.llm.arrays import find_run_offsets
from kerbscope.llm.batches import Batches
from kerbscope.llm.inputs import with_typed_columns
from kerbscope.llm.witnesses import IncrementalTree
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.ordering import order_groups, order_by_ranges

# What a leaf commits to, in order.
LEAF_FIELDS = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "n_chars": "bigint",
    "text": "string",
}

_EMPTY_WITNESS = "CAST(array() AS array<struct<before: string, after: string>>)"
_ROOT_COLUMNS = ("subroot", "root")

# Leaves and nodes are hashed alike. With free text as its siblings, a hash that a document merely
# quotes would fold to that document's leaf, and from there to the root.
_IS_WELL_FORMED_WITNESS = """forall(witness, step ->
    octet_length(step.before) % 64 = 0 AND octet_length(step.after) % 64 = 0
    AND concat(step.before, step.after) NOT RLIKE '[^0-9a-f]')"""


@dataclass(frozen=True)
class MerkleTreeShape:
    """The children of a node, and the levels that one block spans, which change no hash."""

    arity: int = 3
    block_levels: int = 7

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs two or more children, and a block at least one level."
            )

    def height_of(self, block: int) -> int:
        """The least levels of a block. A first one that is not full is all of its tree."""
        return self.block_levels if block else 0


def leaf_hash(text: str = "text") -> str:
    """The hex SHA-256 of the ``LEAF_FIELDS``, each as ``<bytes>:<value>`` or ``-`` for null."""
    values = (f"string({text if name == 'text' else name})" for name in LEAF_FIELDS)
    framed = (
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return f"sha2(concat({', '.join(framed)}), 256)"


def folded_root(leaf: str, witness: str = "witness") -> str:
    """The root that a leaf and a witness lead to, as SQL."""
    parent = "sha2(concat(step.before, node, step.after), 256)"
    return f"aggregate({witness}, {leaf}, (node, step) -> {parent})"


def proof_hash(witness: str = "witness") -> str:
    """The hash of a witness's siblings, level by level and from left to right, as SQL."""
    return f"sha2(array_join(transform({witness}, step -> step.before || step.after), ''), 256)"


def build_manifest(
    docs: DataFrame, shape: MerkleTreeShape = MerkleTreeShape()
) -> DataFrame:
    """For every row: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and its ``witness``.

    A node is the hash of its children's hex digests, and the last of a level may have fewer, even
    one. Leaves ascend by id and subroots by the bytes of their source, nulls first in both; rows
    that tie in their id go by their leaf, and a repeated row is a leaf each time. Null differs from
    empty in every field, and texts of any length are hashed whole. Other columns are ignored, and
    an empty table has no root and gives no rows.
    """
    leaves = with_typed_columns(docs, **LEAF_FIELDS).selectExpr(
        "doc_id", "source", f"{leaf_hash()} leaf"
    )
    return _with_witnesses(leaves, shape)


def audit_texts(
    docs: DataFrame, shape: MerkleTreeShape = MerkleTreeShape()
) -> DataFrame:
    """``build_manifest``, and the proof of each row tried on its ``received_text``.

    ``folded_root`` is what the witness makes of the leaf with that text, and ``verified`` says that
    this is the root. A null text verifies only against a null one.
    """
    leaves = with_typed_columns(docs, **LEAF_FIELDS, received_text="string").selectExpr(
        "doc_id",
        "source",
        f"{leaf_hash()} AS leaf",
        f"{leaf_hash('received_text')} AS received",
    )
    folded = assign(_with_witnesses(leaves, shape), folded_root=folded_root("received"))
    return assign(folded, verified="folded_root = root").drop("received")


def verify_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """For every row its ``doc_id``, and whether it is ``verified`` to lie under a trusted ``root``.

    The documents may be any part of the corpus, and the saved manifest need not be trusted. A row
    that was changed or added, or whose witness was, fails; so does one whose witness is null or
    holds anything but whole digests. Repeated rows all come back.
    """
    trusted = bytes.fromhex(root).hex()
    leaves = with_typed_columns(docs, **LEAF_FIELDS).selectExpr(
        "doc_id", f"{leaf_hash()} AS leaf"
    )
    proven = manifest.where(
        f"{_IS_WELL_FORMED_WITNESS} AND {folded_root('leaf')} = '{trusted}'"
    )
    proven = aggregate(proven, ["leaf"], is_proven="any(true)")
    found = lookup_join(leaves, proven, ["leaf"], "left", weight=2)
    return found.selectExpr("doc_id", "is_proven IS NOT NULL AS verified")


def _with_witnesses(leaves: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to rows of ``doc_id``, ``source`` and ``leaf``."""

    def above_all(top: DataFrame) -> DataFrame:
        return assign(
            top, subroot="string(NULL)", root="digest", witness=_EMPTY_WITNESS
        )

    def above_sources(subroots: DataFrame) -> DataFrame:
        ranked = order_groups(subroots.drop("place"), [], ["tree"], row_count(subroots))
        nodes = ranked.numbered("place").result()
        nodes = nodes.selectExpr(
            "'' AS tree", "place - 1 AS place", "digest", "tree AS source"
        )
        return _build_witnesses(nodes, shape, above_all).selectExpr(
            "source AS tree", "0L AS place", "digest AS subroot", "root", "witness"
        )

    # The last key lets even copies of one row be shared among tasks.
    saved = materialise(assign(leaves, copy="monotonically_increasing_id()"))
    ranked = order_by_ranges(
        saved, ["source"], ["doc_id", "leaf", "copy"], row_count(saved)
    )
    nodes = assign(ranked.numbered("place").result().drop("copy"), place="place - 1")
    nodes = materialise(nodes.withColumnsRenamed({"source": "tree", "leaf": "digest"}))
    proven = _build_witnesses(nodes, shape, above_sources)
    proven = proven.withColumnsRenamed({"tree": "source", "digest": "leaf"})
    return proven.select(*leaves.columns, *_ROOT_COLUMNS, "witness")


def _build_witnesses(
    nodes: DataFrame, shape: MerkleTreeShape, above: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Give each ``digest``, which has a ``place`` from 0 in its ``tree``, its whole witness.

    ``above`` does the same for the trees' own roots, once each tree is down to one.
    """
    roots = materialise(_compute_block_roots(nodes, shape))
    is_top = roots.where("place > 0").isEmpty()
    return _compute_block_witnesses(
        nodes, above(roots) if is_top else _build_witnesses(roots, shape, above), shape
    )


def _compute_block_roots(nodes: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """The next tier: the root of each block, whose number is its ``place`` there."""

    def hash_blocks(batches: Batches) -> Batches:
        roots = []
        for (name, number), block in _blocks(batches):
            tree = IncrementalTree(shape.arity)
            for digest in block["digest"].to_pylist():
                tree.append(digest)
            digest = tree.close(shape.height_of(number))
            roots.append({"tree": name, "place": number, "digest": digest})
        yield pa.RecordBatch.from_pylist(roots, schema)

    nodes = nodes.select("tree", "place", "digest")
    fields = nodes.schema.toNullable()
    schema = to_arrow_schema(fields)
    return _partition_by_block(_with_block_id(nodes, shape)).mapInArrow(
        hash_blocks, fields
    )


def _compute_block_witnesses(
    nodes: DataFrame, roots: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Each node's witness within its block, followed by that of the block's root."""

    def prove_blocks(batches: Batches) -> Batches:
        for (_, number), block in _blocks(batches):
            (head,), members = block[:1].to_pylist(), block[1:]
            tree, witnesses = IncrementalTree(shape.arity), [
                [] for _ in range(len(members))
            ]
            for digest, witness in zip(members["digest"].to_pylist(), witnesses):
                tree.append(digest, witness)
            tree.close(shape.height_of(number))
            found = {name: [head[name]] * len(members) for name in _ROOT_COLUMNS}
            found["witness"] = [witness + head["witness"] for witness in witnesses]
            columns = [found.get(name, members[name]) for name in members.schema.names]
            yield pa.record_batch(columns, members.schema)

    heads = roots.selectExpr(
        "tree", "place AS block", "-1L AS place", *_ROOT_COLUMNS, "witness"
    )
    rows = _partition_by_block(
        _with_block_id(nodes, shape).unionByName(heads, allowMissingColumns=True)
    )
    return rows.mapInArrow(prove_blocks, rows.schema).drop("block")


def _with_block_id(nodes: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    return assign(nodes, block=f"place DIV {shape.arity**shape.block_levels}")


def _partition_by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions(
        "tree", "block", "place"
    )


def _blocks(
    batches: Batches,
) -> Iterator[tuple[tuple[str | None, int], pa.RecordBatch]]:
    """The tree and number of each block in sorted batches, and its rows."""

    def pieces() -> Iterator[tuple[tuple[str | None, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            trees = pc.dictionary_encode(batch["tree"], null_encoding="encode").indices
            for start, stop in pairwise(
                find_run_offsets(*map(np.asarray, (trees, batch["block"])))
            ):
                piece = batch[start:stop]
                yield (piece["tree"][0].as_py(), piece["block"][0].as_py()), piece

    for key, parts in groupby(pieces(), itemgetter(0)):
        yield key, pa.concat_batches([part for _, part in parts])
