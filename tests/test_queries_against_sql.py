"""Test that every deterministic named query matches its DuckDB reference SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from kerbscope import sql
from kerbscope.catalog import get_named_queries


@pytest.mark.parametrize("query", list(filter(sql.has_statement, get_named_queries())))
def test_query_matches_reference_sql(ask, answers, query):
    answers.assert_matches(query, ask(query))


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in get_named_queries().items():
        assert f"`{name}`" in guide and query.__doc__ in guide
