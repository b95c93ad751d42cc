"""Test the trigram-indexed secret scan against running every rule on every text."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbscope.llm import queries
from kerbscope.llm.trigram_queries import trigram_query
from tests.helpers import table
from tests.llm import plain
from tests.llm.samples import to_multiset, documents, generate_prose

# All credentials in this file are fake test data.
HEX = "0123456789abcdef"
EXTRA_SECRETS_BY_KIND = {
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 20,
    "google": "AIza" + "X" * 35,
    "jwt": ".".join(["eyJ" + "X" * 9] * 3),
    "url_password": "ftp://someone:" + "made-up" + "@host.example",
    "private_key": "\nXXXX\n".join(
        f"-----{marker} EC PRIVATE KEY-----" for marker in ("BEGIN", "END")
    ),
}
TEXTS_WITH_SECRETS = [
    f'😀é token = "{HEX}" and {HEX[:-1]} and {HEX.upper()}',
    f"API_KEY:'AKIA{'X' * 14}' AKIA{'X' * 13} apikey={'x' * 11}",
    f"token=password= '{'x' * 12}' PassWd\" : {'x' * 12}",
    f"\N{LATIN SMALL LETTER LONG S}ecret={'x' * 12} secret\t={'x' * 12} a token, a password",
    f"{generate_prose(0, 20_000)} secret={'x' * 12}",
    *EXTRA_SECRETS_BY_KIND.values(),
]

REGEX_ATOMS = st.sampled_from(
    ["a", "b", "A", "é", "ab", "bab", ".", "[ab]", "[^a]", "[a-c]", r"\b", "$"]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{0}"])
    )
    | st.builds("(?{}{})".format, st.sampled_from(["i:", "iu:", "=", "!", ">"]), inner),
    max_leaves=8,
)


def trigrams_of(text):
    return {
        int.from_bytes(bytes(gram))
        for gram in plain.grams((text or "").encode().lower(), 3)
    }


def collect_spans_by_row(df):
    return to_multiset((row.doc_id, *map(tuple, row.spans)) for row in df.collect())


@pytest.mark.parametrize(
    ("pattern", "needed"),
    [
        ("Hello.*world", [["hello", "world"]]),
        ("api_?key", [["apikey"], ["api_key"]]),
        ("ab[cd]e+", [["abce"], ["abde"]]),
        ("abc(def)?", [["abc"]]),
        ("abc|de", None),
        ("(abc)*", None),
        ("[0-9a-f]{16,}", None),
    ],
)
def test_trigram_query_matches_expected_terms(pattern, needed):
    query = trigram_query(pattern)
    expected = needed and {
        frozenset().union(*map(trigrams_of, term)) for term in needed
    }
    assert (query and set(query)) == expected


@given(
    REGEX_PATTERNS,
    st.lists(st.text("aabbABcéÉ ", max_size=9), min_size=20, max_size=20),
)
@settings(max_examples=400, deadline=None)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    if query := trigram_query(pattern):
        for text in filter(re.compile(pattern, re.ASCII).search, texts):
            assert any(term <= trigrams_of(text) for term in query)
