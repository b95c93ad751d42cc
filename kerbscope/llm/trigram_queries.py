"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular expression matching with a trigram index", 2012. A trigram is three UTF-8
bytes with A to Z lowercased, read as one big-endian integer.
"""

from __future__ import annotations

import re
from re import _parser as syntax
from typing import Any

# An expansion is the bytes of one possible match, with _GAP as a wildcard for arbitrary content.
# The wildcard byte never occurs in UTF-8.
_GAP = b"\xff"
_MAX_EXPANSIONS = 256
_MAX_CHAR_CLASS_SIZE = 8
_MAX_REPEATS = 8
_REPEAT_OPCODES = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")


def trigram_query(pattern: str) -> list[frozenset[int]] | None:
    """Return trigram sets such that any matching text contains all trigrams of at least one set.

    Return None if no trigram is required, in which case a full scan is needed.
    """
    terms = set(
        map(_extract_trigrams, _expand_sequence(syntax.parse(pattern, re.ASCII)))
    )
    if frozenset() in terms:
        return None
    return sorted(
        (term for term in terms if not any(other < term for other in terms)), key=sorted
    )


def _extract_trigrams(spelling: bytes) -> frozenset[int]:
    return frozenset(
        int.from_bytes(literal[i : i + 3], "big")
        for literal in spelling.split(_GAP)
        for i in range(len(literal) - 2)
    )


def _expand_sequence(sequence: Any) -> set[bytes]:
    return _concat_expansions(
        [_expand_node(opcode.name, value) for opcode, value in sequence]
    )


def _concat_expansions(parts: list[set[bytes]]) -> set[bytes]:
    """Concatenate every combination of the parts' expansions.

    A part that would exceed ``_MAX_EXPANSIONS`` becomes a wildcard, which only widens the query.
    """
    expansions = {b""}
    for suffixes in parts:
        if len(expansions) * len(suffixes) > _MAX_EXPANSIONS:
            suffixes = {_GAP}
        expansions = {prefix + suffix for prefix in expansions for suffix in suffixes}
    return expansions


def _expand_node(opcode: str, value: Any) -> set[bytes]:
    if opcode == "LITERAL":
        return {chr(value).encode(errors="surrogatepass").lower()}
    if opcode == "RANGE" and value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
        code_points = range(value[0], value[1] + 1)
        return set().union(
            *(_expand_node("LITERAL", code_point) for code_point in code_points)
        )
    if opcode == "IN":
        members = set().union(*(_expand_sequence([member]) for member in value))
        return (
            {_GAP}
            if _GAP in members or len(members) > _MAX_CHAR_CLASS_SIZE
            else members
        )
    if opcode == "BRANCH":
        return set().union(*map(_expand_sequence, value[1]))
    if opcode == "SUBPATTERN" and not value[1] & re.UNICODE:
        return _expand_sequence(value[3])
    if opcode in _REPEAT_OPCODES:
        min_count, max_count, body = *value[:2], _expand_sequence(value[2])
        if (min_count, max_count) == (0, 1):
            return body | {b""}
        num_unrolled = min(min_count, _MAX_REPEATS)
        return _concat_expansions(
            [body] * num_unrolled + [{_GAP}] * (num_unrolled < max_count)
        )
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {b""}
    return {_GAP}
