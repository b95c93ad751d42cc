"""Naive Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
import struct
import zlib
from collections import Counter
from collections.abc import Sequence

import regex
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(ids_to_bytes(ids))


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def grams(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def split_into_pieces(
    ids: Sequence[int], capacity: int
) -> list[tuple[int, int, Sequence[int]]]:
    """Return the index, start offset and token ids of each piece."""
    ends = sorted(range(len(ids), 0, -capacity))
    return [
        (i, start, ids[start:end])
        for i, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = grams(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(fingerprints: set[int], max_distance: int) -> set[frozenset[int]]:
    components: list[set[int]] = []
    for fp in fingerprints:
        adjacent = [
            c
            for c in components
            if any(((fp ^ x) % 2**64).bit_count() <= max_distance for x in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            {fp}.union(*adjacent)
        ]
    return set(map(frozenset, components))


def simhash_rows(rows: Sequence[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    min_doc_ids = {}
    for component in groups(set(fingerprints), 3):
        ids = [
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in component and row[0] is not None
        ]
        min_doc_ids |= dict.fromkeys(component, min(ids, default=None))
    return [
        (row[0], f"{fp:016x}", min_doc_ids[fp]) for row, fp in zip(rows, fingerprints)
    ]


def text_statistics(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = grams(tokens, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    matches = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            BASE_SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def count_ngrams(text: str | None, order: int) -> Counter:
    """Count all n-grams up to ``order``, storing the total word count under the empty tuple."""
    tokens = words(text)
    return Counter(
        [g for n in range(1, order + 1) for g in grams(tokens, n)] + [()] * len(tokens)
    )


def backoff_rows(
    rows: Sequence[tuple], training_rows: Sequence[tuple] | None, order: int
) -> list:
    corpus_counts = Counter()
    for _, text in rows if training_rows is None else training_rows:
        corpus_counts.update(count_ngrams(text, order))
    scored_rows = []
    for doc_id, text in rows:
        doc_counts = count_ngrams(text if training_rows is None else "", order)
        tokens = words(text)
        log_score = n_backoffs = n_unknown = 0
        for i in range(len(tokens)):
            ngram = tuple(tokens[max(0, i + 1 - order) : i + 1])
            while len(ngram) > 1 and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            n_unknown += corpus_counts[ngram] == doc_counts[ngram]
            context_count = max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            log_score += math.log10(
                (corpus_counts[ngram] - doc_counts[ngram] or 0.4) / context_count
            )
        scored_rows.append(
            (
                doc_id,
                len(tokens),
                n_backoffs,
                n_unknown,
                log_score + n_backoffs * math.log10(0.4),
            )
        )
    return sorted(
        scored_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf(fields: Sequence) -> str:
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's Merkle proof (left and right siblings per level)."""
    nodes, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        siblings = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            parent, position = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(siblings[parent][:position]),
                    "".join(siblings[parent][position + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256("".join(group)) for group in siblings
        ], leaves_per_node * arity
    return nodes[0], proofs


def manifest_rows(rows: Sequence[tuple], arity: int = 3) -> list[tuple]:
    """Map (id, source, lang, n_chars, text) rows to (id, source, leaf, subroot, root, proof)."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    source_leaves = [
        sorted(
            (row[0] is not None, row[0], merkle_leaf(row))
            for row in rows
            if row[1] == source
        )
        for source in sources
    ]
    subtrees = [
        merkle_tree([leaf for *_, leaf in leaves], arity) for leaves in source_leaves
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, source, leaf, subroot, root, (*leaf_proof, *subroot_proof))
        for source, leaves, (subroot, leaf_proofs), subroot_proof in zip(
            sources, source_leaves, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(leaves, leaf_proofs)
    ]


def rearranged(doc_id: int | None, units: Sequence[str], seed: int = 1) -> tuple:
    """Apply fill-in-the-middle (FIM) to one document.

    Return the id, unit count, form, prefix and middle lengths in code points, and output text.
    """
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    text = "".join(units)
    split_hash_a, split_hash_b, sample_hash, form = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(h % (len(units) + 1) for h in (split_hash_a, split_hash_b))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    outputs = {"spm": f"<S>{suffix}<P>{prefix}<M>", "psm": f"<P>{prefix}<S>{suffix}<M>"}
    form = "spm" if form % 100 < 20 else "psm"
    return doc_id, len(units), form, len(prefix), len(middle), outputs[form] + middle
