"""Test boundary sets against offset lists and fill-in-the-middle output against string slicing."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbscope.llm import queries
from kerbscope.llm.boundary_set import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from kerbscope.llm.fill_in_middle import (
    FillInMiddle,
    apply_fill_in_middle,
    restore_text,
)
from tests.helpers import table
from tests.llm import plain
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    read_table_rows,
)

UNIT_PATTERNS = {"code_point": "(?s).", "word": r"(?a)\S*\s+|\S+", "line": r".*\n|.+"}


@settings(deadline=None, database=None)
@pytest.mark.parametrize("kind", [ArrayContainer, BitmapContainer, RunContainer])
@given(st.lists(st.booleans(), min_size=1, max_size=70))
def test_container_selects_members_by_rank(kind, mask):
    container = kind(np.array(mask))
    members = np.flatnonzero(mask).tolist()
    assert [container.select(rank) for rank in range(len(members))] == members


def test_boundary_set_uses_smallest_container_and_skips_empty_spans():
    offsets = np.arange(CONTAINER_SPAN)
    mask = np.concatenate(
        [offsets >= 0, offsets % 3 == 0, offsets < 0, offsets % 50 == 35, [True]]
    )
    boundaries = BoundarySet(mask)
    members = np.flatnonzero(mask)
    expected_types = [RunContainer, BitmapContainer, ArrayContainer]
    assert list(map(type, boundaries.containers[:-1])) == expected_types
    edge_ranks = np.flatnonzero(np.diff(members // CONTAINER_SPAN))
    ranks = [*range(0, len(members), 97), *edge_ranks, *(edge_ranks + 1)]
    assert list(map(boundaries.select, ranks)) == members[ranks].tolist()
    assert len(boundaries) == len(members)
    with pytest.raises(IndexError):
        boundaries.select(len(members))


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_texts_split_at_unit_boundaries_and_round_trip(spark, unit):
    rng = random.Random(0)
    parts = [*"aé字😀 \n<M>", "\r\n", "P>", "<S"]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(parts, k=n % 20))) for n in range(10, 400)
    ]
    rows += [(n, "a" * 70_000 + "字 " * 30_000 + "line\n" * 9) for n in range(400, 410)]
    config = FillInMiddle(unit, seed=7)
    result_df = apply_fill_in_middle(documents(spark, rows), config)
    expected = [
        plain.rearranged(doc_id, re.findall(UNIT_PATTERNS[unit], text or ""), 7)
        for doc_id, text in rows
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    restored_df = result_df.selectExpr("doc_id", restore_text("text", "form", config))
    assert to_multiset(restored_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_custom_sentinels_and_rates(spark):
    sentinels = {
        "prefix": "<|fim_prefix|>",
        "suffix": "<|fim_suffix|>",
        "middle": "{'mid'\\}",
    }
    config = FillInMiddle(percent=100, suffix_first_percent=100, **sentinels)
    rows = [(n, "a <P> b") for n in range(30)] + [(30, "a <|fim_suffix|>")]
    result_df = apply_fill_in_middle(
        table(spark, "doc_id long, text string", rows), config
    )
    restored_df = result_df.selectExpr(
        "doc_id", restore_text("text", "form", config), "form"
    )
    assert to_multiset(restored_df) == to_multiset(
        (*row, "spm" if row[0] < 30 else "plain") for row in rows
    )
    assert (
        "Exchange" not in get_physical_plan(restored_df)
        and get_physical_plan(restored_df).count("EvalPython") == 1
    )


@pytest.mark.parametrize("marks", [{"prefix": "<S>"}, {"middle": "##"}, {"suffix": ""}])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="No mark"):
        FillInMiddle(**marks)


def test_empty_input_yields_no_rows(spark):
    assert apply_fill_in_middle(documents(spark, [])).isEmpty()


def test_corpus_output_matches_reference(spark, data_dir):
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        *metadata, output = plain.rearranged(doc_id, text or "")
        expected.append((*metadata, plain.sha256(output), plain.sha256(text or "")))
    assert to_multiset(queries.fill_in_middle(spark, data_dir)) == to_multiset(expected)
