"""Score documents with a stupid-backoff n-gram model, implemented with joins.

A word's score is its relative frequency given the longest context it was seen with, multiplied by a
fixed factor for each context word dropped (Brants et al., "Large language models in machine
translation", 2007). There is no pruning: every n-gram of every document is counted by 64-bit hash.

Documents are grouped into blocks. The n-grams of all blocks are hash-partitioned, aggregated into
count tables, and joined to those tables. The counts are shuffled back to their blocks only to be
aligned with word positions; backoff and per-document aggregation run in SQL. Three optimisations
limit the cost:

- N-grams are pre-aggregated per block, so even the most frequent one has only one row per block.
- N-grams are shuffled as arrays and exploded afterwards; counts are shuffled back as varints.
- The hash space is processed in several passes, each of which cleans up its shuffle files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbscope.functions.literals import double
from kerbscope.llm.arrays import (
    to_binary_array,
    offsets_from_lengths,
    decode_varints,
    to_list_array,
    find_run_offsets,
    encode_varints,
)
from kerbscope.llm.inputs import WORD_PATTERN, select_document_texts, token_hashes
from kerbscope.llm.word_blocks import (
    BLOCK_SCHEMA,
    WordBlock,
    build_word_blocks,
    hash_range,
)
from kerbscope.operators.frames import aggregate, assign, materialise, row_count
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.ordering import order_groups
from kerbscope.session import parallelism, session_conf

# Keep partitions small enough that their hash tables mostly fit in the CPU cache.
_NGRAMS_PER_PARTITION = 500_000
_BLOCKS_PER_TASK = 4
_DOCUMENTS_PER_BATCH = 256
_PASS_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Join tables partitioned by bucket on (bucket, gram) without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A partition's groups all fit in the fast hash map and never need sort-based aggregation.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        _NGRAMS_PER_PARTITION
    ),
}


@dataclass(frozen=True)
class StupidBackoff:
    """Model parameters: the maximum n-gram order and the backoff factor.

    ``block_words`` limits task memory and ``passes`` limits disk usage. Neither affects the scores.
    """

    order: int = 3
    factor: float = 0.4
    block_words: int = 1_000_000
    passes: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.order, self.block_words, self.passes) < 1
            or not 0 < self.factor <= 1
        ):
            raise ValueError(
                "The sizes must be positive, and the factor above 0 and at most 1."
            )


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    model: StupidBackoff = StupidBackoff(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` for each input row.

    N-gram counts come from ``training``. If it is None, scoring is leave-one-out: each document is
    scored against all other rows of ``docs``, including its duplicates, so it cannot predict
    itself. Words are lowercased runs of letters and digits, and n-grams never cross document
    boundaries. A document's first words use the available context without a backoff penalty, and an
    unknown word counts as ``factor`` occurrences. ``n_backoffs`` and ``n_unknown`` report the
    number of backoffs and unknown words.

    Null or empty text gets a score of 0 and a null perplexity. Long texts are never truncated.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns
    no rows.
    """
    blocks, block_count, word_count = blocked_docs = _blocks(docs, model)
    training_blocks, _, corpus_words = (
        blocked_docs if training is None else _blocks(training, model)
    )
    ngrams_per_pass = model.order * max(corpus_words, word_count) / model.passes
    num_buckets = max(
        math.ceil(ngrams_per_pass / _NGRAMS_PER_PARTITION),
        parallelism(docs.sparkSession),
    )

    def look_up_counts(part: int) -> DataFrame:
        doc_ngrams = _explode_ngrams(blocks, model, part, num_buckets)
        if training is None:
            # An n-gram that occurs only once cannot appear in any other document.
            counts = _count_table(doc_ngrams).where("total > 1")
        else:
            counts = _count_table(
                _explode_ngrams(training_blocks, model, part, num_buckets)
            )
        joined = doc_ngrams.join(counts.hint("shuffle_hash"), ["bucket", "gram"])
        # total is never below n. Both sides read all columns so that Spark reuses the exchange.
        agg_exprs = {
            "slots": "collect_list(slot)",
            "counts": "collect_list(greatest(total, n))",
        }
        slot_counts = aggregate(joined, ["bucket", "block"], **agg_exprs)
        encoded = slot_counts.mapInArrow(
            _encode_slot_counts, "block int, answers binary"
        )
        return assign(materialise(encoded), part=str(part))

    with session_conf(docs.sparkSession, _PASS_CONF):
        block_counts = reduce(DataFrame.union, map(look_up_counts, range(model.passes)))
    num_tasks = max(1, math.ceil(block_count / _BLOCKS_PER_TASK))
    blocks, block_counts = (
        df.repartitionById(num_tasks, "block") for df in (blocks, block_counts)
    )
    ngram_counts = _get_ngram_counts_by_word(
        blocks, block_counts, model, leave_out=training is None
    )
    corpus_size_expr = (
        f"{corpus_words}L - n_words" if training is None else f"{corpus_words}L"
    )
    return _sum_scores(ngram_counts, model, corpus_size_expr)


def _blocks(docs: DataFrame, model: StupidBackoff) -> tuple[DataFrame, int, int]:
    """Group documents into blocks and return the blocks, the block count and the word count.

    Blocks are numbered consecutively from 0 so that they can be spread evenly across tasks.
    """
    words = select_document_texts(docs).selectExpr(
        "doc_id", f"{token_hashes('lower(text)', WORD_PATTERN)} words"
    )
    blocks = words.mapInArrow(
        lambda batches: build_word_blocks(batches, model.block_words), BLOCK_SCHEMA
    )
    blocks = materialise(assign(blocks, origin="monotonically_increasing_id()"))
    sizes = materialise(blocks.select("origin", "n_words"))
    block_count = row_count(blocks)
    numbered = (
        order_groups(sizes, [], ["origin"], block_count).numbered("place").result()
    )
    block_ids = numbered.selectExpr("origin", "int(place - 1) AS block")
    word_count = aggregate(sizes, words="coalesce(sum(n_words), 0)").first().words
    return lookup_join(blocks, block_ids, ["origin"]), block_count, word_count


def _explode_ngrams(
    blocks: DataFrame, model: StupidBackoff, part: int, num_buckets: int
) -> DataFrame:
    """Return each ``block``'s distinct n-grams for one pass, partitioned by hash ``bucket``.

    ``n`` is the n-gram's count in the block; ``slot`` is its index within that block and pass.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            grams = WordBlock(row, model.order).grams
            grams = grams[np.flatnonzero(hash_range(grams, model.passes) == part)]
            grams, counts = np.unique(grams, return_counts=True)
            bucket = hash_range(grams, model.passes * num_buckets) - part * num_buckets
            offsets = find_run_offsets(bucket)
            yield pa.record_batch(
                {
                    "block": np.repeat(row["block"].to_numpy(), len(offsets) - 1),
                    "bucket": bucket[offsets[:-1]].astype(np.int32),
                    "first_slot": offsets[:-1].astype(np.int32),
                    "grams": to_list_array(grams, offsets),
                    "counts": to_list_array(counts.astype(np.int32), offsets),
                }
            )

    schema = (
        "block int, bucket int, first_slot int, grams array<bigint>, counts array<int>"
    )
    partitioned = blocks.mapInArrow(count_ngrams, schema).repartitionById(
        num_buckets, "bucket"
    )
    return partitioned.selectExpr("*", "posexplode(grams) AS (place, gram)").selectExpr(
        "bucket", "gram", "block", "first_slot + place AS slot", "counts[place] AS n"
    )


def _count_table(grams: DataFrame) -> DataFrame:
    # The filter is always true; it prevents column pruning so both join sides read the same columns.
    return aggregate(
        grams, ["bucket", "gram"], total="sum(n) FILTER (WHERE block + slot >= 0)"
    )


def _encode_slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each run of ascending slots in a block as varint pairs of (slot delta, count).

    A delta of 0 resets the position, so runs can be concatenated and decoded in any order.
    """
    for batch in filter(len, batches):
        slots, counts = (
            batch[name].flatten().to_numpy() for name in ("slots", "counts")
        )
        block_ids = np.repeat(batch["block"].to_numpy(), batch["slots"].value_lengths())
        starts = np.flatnonzero(
            np.append(True, (np.diff(block_ids) != 0) | (np.diff(slots) <= 0))
        )
        deltas = np.diff(slots, prepend=0)
        deltas[starts] = slots[starts] + 1
        data, offsets = encode_varints(
            np.insert(np.column_stack([deltas, counts]), starts, 0, 0).ravel()
        )
        run_offsets = np.append(
            offsets[2 * (starts + np.arange(len(starts)))], len(data)
        )
        yield pa.record_batch(
            {"block": block_ids[starts], "answers": to_binary_array(data, run_offsets)}
        )


def _decode_slot_counts(
    answers: pa.Table, passes: int, grams: np.ndarray
) -> np.ndarray:
    """Decode the count of each of a block's sorted distinct n-grams; unmatched n-grams get 0."""
    counts = np.zeros(len(grams), dtype=np.int64)
    for part, offset in enumerate(
        np.searchsorted(hash_range(grams, passes), range(passes))
    ):
        runs = answers["answers"].filter(answers["part"].to_numpy() == part)
        deltas, slot_counts = (
            decode_varints(b"".join(runs.to_pylist())).reshape(-1, 2).T
        )
        prefix_sums = np.cumsum(deltas)
        slots = prefix_sums - np.maximum.accumulate(prefix_sums * (deltas == 0)) - 1
        counts[offset + slots[deltas > 0]] = slot_counts[deltas > 0]
    return counts


def _get_ngram_counts_by_word(
    blocks: DataFrame, block_counts: DataFrame, model: StupidBackoff, leave_out: bool
) -> DataFrame:
    """Return one row per document; ``of_<n>`` holds the count of the n-gram ending at each word."""
    count_cols = [f"of_{n}" for n in range(1, model.order + 1)]

    def align_counts(row: pa.Table, answers: pa.Table) -> pa.Table:
        block = WordBlock(row.combine_chunks().to_batches()[0], model.order)
        counts_by_order = block.corpus_counts(
            partial(_decode_slot_counts, answers, model.passes), leave_out
        )
        count_arrays = [
            to_list_array(counts, offsets_from_lengths(block.lengths))
            for counts in counts_by_order
        ]
        row_ids = (row["block"][0].as_py() << 32) + np.arange(len(block.lengths))
        columns = {"row_no": row_ids, "doc_id": block.doc_ids, "n_words": block.lengths}
        table = pa.table(columns | dict(zip(count_cols, count_arrays)))
        return pa.Table.from_batches(table.to_batches(_DOCUMENTS_PER_BATCH))

    count_fields = ", ".join(f"{name} array<bigint>" for name in count_cols)
    cogrouped = blocks.groupBy("block").cogroup(block_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        align_counts, f"row_no bigint, doc_id bigint, n_words bigint, {count_fields}"
    )


def _sum_scores(
    documents: DataFrame, model: StupidBackoff, corpus_size_expr: str
) -> DataFrame:
    """Score each word using its longest n-gram with a nonzero count, then sum per document."""

    def build_backoff_expr(value_template: str, default: str) -> str:
        orders = range(model.order, 1, -1)
        cases = (
            f"WHEN of_{{n}}[at] > 0 THEN {value_template}".format(n=n, context=n - 1)
            for n in orders
        )
        return f"CASE WHEN at IS NULL THEN NULL {' '.join(cases)} ELSE {default} END"

    factor = double(model.factor)
    unigram_expr = (
        f"IF(of_1[at] > 0, of_1[at], {factor}) / greatest({corpus_size_expr}, 1)"
    )
    words = assign(
        assign(
            documents,
            at="explode_outer(IF(n_words > 0, sequence(0, int(n_words) - 1), NULL))",
        ),
        frequency=build_backoff_expr(
            "of_{n}[at] / greatest(of_{context}[at - 1], 1)", unigram_expr
        ),
        backoffs=f"least(at, {model.order - 1}) - {build_backoff_expr('{context}', '0')}",
    )
    scored = aggregate(
        words,
        ["row_no", "doc_id", "n_words"],
        n_backoffs="coalesce(sum(backoffs), 0)",
        n_unknown="count_if(of_1[at] = 0)",
        log10_score=f"coalesce(sum(log10(frequency)) + sum(backoffs) * log10({factor}), 0)",
    )
    return assign(scored, perplexity="pow(10, -try_divide(log10_score, n_words))").drop(
        "row_no"
    )
