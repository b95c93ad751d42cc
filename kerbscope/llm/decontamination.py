"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed hashes only the words at the positions selected by its mask, so it still matches when
the other words differ (Ma, Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are
joined on their seeds, and each candidate is verified by comparing its context words. The masks are
validated to detect every overlap, so the result is exact. Only built-in expressions and joins are
used.

A seed can occur many times on both sides, e.g. in a run of zeros or a preamble shared by many
items. Flagging and filtering avoid that many-to-many join: each candidate is first checked against
its seed's most frequent context, and only the distinct contexts that fail are compared with the
seed's remaining distinct contexts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbscope.llm.inputs import (
    ROW_KEY,
    WORD_PATTERN,
    restore_original_columns,
    normalize_documents,
    let,
    token_hashes,
    with_normalized_inputs,
)
from kerbscope.operators.frames import aggregate, assign, materialise, over, row_count
from kerbscope.operators.joins import broadcast_if_small, bloom_semi_join, lookup_join

_WORD_HASHES = token_hashes("lower(text)", WORD_PATTERN)


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed matching.

    An overlap is ``window`` aligned words with at most ``substitutions`` mismatches. The default is
    13 matching words out of 16, which covers every shared 13-gram. Positions past the end of either
    text count as mismatches. Words are lowercased runs of letters and digits. In ``masks``, 1 marks
    a word that is hashed. Items shorter than ``passage_words`` are treated as phrases, which any
    text may contain by chance, and items shorter than ``least_words`` are never matched.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("11101011", "11001000111")
    least_words: int = 2
    passage_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "The window must exceed the substitutions and be at most 32 words."
            )
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask is a string of 0 and 1 that begins and ends with 1."
            )
        if any(len(mask) > self.window for mask in self.masks):
            raise ValueError("A mask cannot be longer than the window.")
        if not self._always_hits(self.window, self.window - self.substitutions):
            raise ValueError("These masks would miss some overlaps.")

    def matches_needed(self, n_words: int) -> int | None:
        """Return the number of matching words required to overlap an item of ``n_words`` words.

        Items shorter than the window require the same fraction of their words. Returns None for
        items that are too short to match.
        """
        if n_words < max(self.least_words, 1):
            return None
        return math.ceil(
            min(n_words, self.window) * (self.window - self.substitutions) / self.window
        )

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return masks that detect every overlap with an item of ``n_words`` words.

        Falls back to a contiguous mask if the configured masks could miss an overlap: mismatches
        split the matching words into runs, and the longest run is at least the mean run length.
        """
        min_matches = self.matches_needed(n_words)
        n_words = min(n_words, self.window)
        if min_matches is None:
            return ()
        if self._always_hits(n_words, min_matches):
            return self.masks
        return ("1" * math.ceil(min_matches / (n_words - min_matches + 1)),)

    def _always_hits(self, n_words: int, n_matches: int) -> bool:
        seeds = [
            int(mask, 2) << i
            for mask in self.masks
            for i in range(n_words - len(mask) + 1)
        ]
        cases = combinations([1 << i for i in range(n_words)], n_words - n_matches)
        return all(
            any(not seed & mismatches for seed in seeds)
            for mismatches in map(sum, cases)
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return every overlap between a document and a ``benchmark`` item (``item_id``, ``text``).

    The verified seeds span ``n_words`` words from the zero-based word offsets ``doc_start`` and
    ``item_start``. Null and empty texts never match, and long texts are not truncated. Null ids are
    preserved, rows are deduplicated on id and text, other columns are ignored, and the result is
    empty if either input is empty.

    The output has one row per alignment per item, so use this to inspect flagged documents.
    """
    doc_seeds, item_seeds = _build_candidate_seeds(docs, benchmark, seeds)
    pairs = doc_seeds.join(
        _broadcast_contexts(item_seeds, row_count(item_seeds), seeds), "seed"
    )
    verified = assign(pairs.where(_is_overlap(seeds)), diagonal="place - item_place")
    overlaps = aggregate(
        verified,
        ["key", "item_id", "diagonal"],
        doc_start="bigint(min(place))",
        item_start="bigint(min(item_place))",
        n_words="bigint(max(place + span) - min(place))",
    )
    return overlaps.select("key.doc_id", "*").drop("key", "diagonal")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the ``doc_id``, ``contaminated`` flag and overlap statistics for each row.

    Overlaps less than a window apart are merged, and ``overlap_words`` is the length of the
    longest. Matching a phrase sets only ``has_phrase``. Each row is evaluated on its own text, even
    if its id is null or duplicated. Null and empty texts are never flagged, and nothing is flagged
    if the benchmark is empty.
    """
    window_spec = ["key", "is_phrase"], ["start"]
    prev_stop = f"max(stop) {over(*window_spec, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    spans = _find_matched_spans(docs, benchmark, seeds)
    spans = assign(
        spans, is_first=f"coalesce(start >= {prev_stop} + {seeds.window}, true)"
    )
    spans = assign(spans, place=f"count_if(is_first) {over(*window_spec)}")
    overlap_stats = aggregate(
        aggregate(spans, ["key", "is_phrase", "place"], words="max(stop) - min(start)"),
        ["key"],
        places="count_if(NOT is_phrase)",
        longest="max(words) FILTER (WHERE NOT is_phrase)",
        phrases="any(is_phrase)",
    )
    keys = normalize_documents(docs).selectExpr(f"{ROW_KEY} AS key")
    return lookup_join(keys, overlap_stats, ["key"], "left").selectExpr(
        "key.doc_id",
        "coalesce(places > 0, false) AS contaminated",
        "coalesce(places, 0L) AS n_overlaps",
        "coalesce(longest, 0L) AS overlap_words",
        "coalesce(phrases, false) AS has_phrase",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    phrases: bool = False,
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Set ``phrases`` to also drop phrase matches."""
    spans = _find_matched_spans(docs, benchmark, seeds)
    contaminated_keys = (
        (spans if phrases else spans.where("NOT is_phrase")).select("key").distinct()
    )
    keyed_docs = assign(normalize_documents(docs), key=ROW_KEY)
    return restore_original_columns(
        lookup_join(keyed_docs, contaminated_keys, ["key"], "anti"), docs
    )


def _find_matched_spans(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the ``start`` and ``stop`` word offsets of verified seeds by ``key``, ``is_phrase``."""
    doc_seeds, item_seeds = _build_candidate_seeds(docs, benchmark, seeds)
    seed_cols = ["seed", "is_phrase"]
    contexts = aggregate(
        item_seeds, [*seed_cols, "needed", "expected"], places="count(*)"
    )
    by_frequency = over(seed_cols, ["places DESC", "needed", "expected"])
    contexts = assign(
        contexts,
        rank=f"row_number() {by_frequency}",
        rivals=f"count(*) {over(seed_cols)}",
    )
    contexts = materialise(contexts)
    top_contexts, other_contexts = (
        _broadcast_contexts(contexts.where(rank_filter), row_count(contexts), seeds)
        for rank_filter in ("rank = 1", "rank > 1")
    )

    retry_key = f"IF({_is_overlap(seeds)}, NULL, struct(seed, is_phrase, context))"
    checked = assign(
        doc_seeds.join(top_contexts, "seed"),
        doubt=retry_key,
        part=f"place DIV {seeds.window}",
    )
    checked = checked.where("rivals > 1 OR doubt IS NULL")
    bounds = {"start": "bigint(min(place))", "stop": "bigint(max(place + span))"}
    spans = materialise(
        aggregate(checked, ["key", "is_phrase", "part", "doubt"], **bounds)
    )

    unverified = spans.where("doubt IS NOT NULL")
    same_seed = "doubt.seed = seed AND doubt.is_phrase = is_phrase"
    join_condition = f"{same_seed} AND {_is_overlap(seeds, 'doubt.context')}"
    verified_keys = (
        unverified.select("doubt")
        .distinct()
        .join(other_contexts, F.expr(join_condition), "semi")
    )
    retry_matches = lookup_join(
        unverified, verified_keys, ["doubt"], "semi", weight=seeds.window
    )
    return (
        spans.where("doubt IS NULL")
        .unionByName(retry_matches)
        .select("key", "is_phrase", *bounds)
    )


def _build_candidate_seeds(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return candidate document seeds with ``context`` and benchmark seeds with ``expected``."""
    window = seeds.window
    items = with_normalized_inputs(benchmark, item_id="bigint", text="string")
    items = items.selectExpr("item_id", f"{_WORD_HASHES} AS words").distinct()
    lengths = range(max(window, seeds.least_words, seeds.passage_words) + 1)
    items = materialise(assign(items, length=f"least(size(words), {lengths[-1]})"))
    # Hash documents with a short mask only if some benchmark item requires it.
    item_lengths = [row.length for row in items.select("length").distinct().collect()]
    masks = sorted(
        {mask for n in item_lengths for mask in seeds.masks_for(n)} or seeds.masks
    )
    min_matches = ", ".join(str(seeds.matches_needed(n) or "NULL") for n in lengths)
    mask_literals = (
        ", ".join(f"{int(mask, 2)}L" for mask in seeds.masks_for(n)) for n in lengths
    )
    masks_by_length = ", ".join(f"array({values})" for values in mask_literals)
    item_seeds = _explode_seed_hashes(
        assign(items, needed=f"array({min_matches})[length]"), masks, window, padding=1
    )
    item_seeds = _with_context(
        item_seeds.where(f"array_contains(array({masks_by_length})[length], mask)"),
        window,
    )
    item_seeds = assign(
        item_seeds, is_phrase=f"length < {seeds.passage_words}"
    ).selectExpr(
        "seed",
        "is_phrase",
        "item_id",
        "needed",
        "place AS item_place",
        "context AS expected",
    )
    item_seeds = materialise(item_seeds)

    texts = normalize_documents(docs).selectExpr(
        f"{ROW_KEY} AS key", f"{_WORD_HASHES} AS words"
    )
    candidates = bloom_semi_join(
        _explode_seed_hashes(texts, masks, window, padding=0), item_seeds, "seed"
    )
    return _with_context(candidates, window), item_seeds


def _broadcast_contexts(
    item_seeds: DataFrame, n_rows: int, seeds: SpacedSeeds
) -> DataFrame:
    # A seed with its context is as large as several narrow rows. Above the broadcast threshold only
    # candidate seeds are shuffled, and adaptive query execution splits the skewed ones.
    return broadcast_if_small(item_seeds, n_rows * seeds.window // 2)


def _is_overlap(seeds: SpacedSeeds, context: str = "context") -> str:
    """Build a SQL predicate: some window of the context matches ``expected`` in ``needed`` words."""
    window = seeds.window
    match_flags = f"zip_with({context}, expected, (word, other) -> int(word = other))"
    match_bits = f"aggregate({match_flags}, 0L, (bits, bit) -> 2 * bits + bit)"
    counts = (
        f"bit_count(agree & {((1 << window) - 1) << shift}L)" for shift in range(window)
    )
    max_matches = let("agree", match_bits, f"array_max(array({', '.join(counts)}))")
    return f"{max_matches} >= needed"


def _explode_seed_hashes(
    texts: DataFrame, masks: list[str], window: int, padding: int
) -> DataFrame:
    """Pad ``words`` on both sides and emit one row per ``mask`` and valid offset (``place``)."""
    margin = window - 1

    def build_stack_row(mask: str) -> str:
        hashed_words = (
            f"words[place + {margin + i}]" for i, bit in enumerate(mask) if bit == "1"
        )
        return f"{int(mask, 2)}L, {len(mask)}, xxhash64({int(mask, 2)}L, {', '.join(hashed_words)})"

    pad_array = f"array_repeat({padding}L, {margin})"
    length = f"size(words) - {2 * margin}"
    padded = assign(texts, words=f"concat({pad_array}, words, {pad_array})")
    exploded = assign(
        padded, place=f"explode(IF({length} > 0, sequence(0, {length} - 1), NULL))"
    )
    stack_expr = f"stack({len(masks)}, {', '.join(map(build_stack_row, masks))}) AS (mask, span, seed)"
    return exploded.selectExpr("*", stack_expr).where(f"place + span <= {length}")


def _with_context(seed_hashes: DataFrame, window: int) -> DataFrame:
    """Replace ``words`` with ``context``, the words that share a window with the seed's start."""
    return assign(
        seed_hashes, context=f"slice(words, place + 1, {2 * window - 1})"
    ).drop("words")
