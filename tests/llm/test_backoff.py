"""Test Stupid Backoff scoring against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbscope.llm import backoff, queries
from kerbscope.llm.arrays import decode_varints, encode_varints
from kerbscope.llm.backoff import StupidBackoff, score_documents
from kerbscope.llm.word_blocks import build_word_blocks
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)

SCORE_COLUMNS = ("doc_id", "n_words", "n_backoffs", "n_unknown", "log10_score")
SINGLE_PASS_BACKOFF = StupidBackoff(passes=1)


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(numbers):
    data, offsets = encode_varints(np.array(numbers, dtype=np.int64))
    assert np.diff(offsets).tolist() == [
        max(1, math.ceil(n.bit_length() / 7)) for n in numbers
    ]
    assert decode_varints(data.tobytes()).tolist() == numbers


def test_word_blocks_merge_small_batches_and_split_large_ones():
    lengths_per_batch = [*[[9]] * 25, [], [60] * 4, [0]]
    schema = pa.schema({"doc_id": pa.int64(), "words": pa.list_(pa.int64())})
    batches = [
        pa.record_batch([lengths, [[7] * n for n in lengths]], schema)
        for lengths in lengths_per_batch
    ]
    lengths_per_block = [
        block["lengths"][0].as_py() for block in build_word_blocks(batches, 100)
    ]
    assert lengths_per_block == [[9] * 10, [9] * 10, [9] * 5, [60, 60], [60], [60], [0]]


def test_scores_match_hand_computed_values(spark):
    training_df = documents(spark, [(1, "a b c"), (2, "A b, d."), (3, "c d")])
    scored_df = score_documents(
        documents(spark, [(1, "a b c d a z"), (2, "")]),
        training_df,
        SINGLE_PASS_BACKOFF,
    )
    log_score = math.log10(
        2 / 8 * (2 / 2) * (1 / 2) * (0.4 / 2) * (0.16 * 2 / 8) * (0.16 * 0.4 / 8)
    )
    expected = [
        (1, 6, 5, 1, log_score, 10 ** (-log_score / 6)),
        (2, 0, 0, 0, 0.0, None),
    ]
    assert_rows_equal(collect_sorted_rows(scored_df), expected)


@pytest.mark.parametrize(
    "model", [StupidBackoff(1, passes=1), StupidBackoff(4, block_words=200, passes=2)]
)
def test_leave_one_out_scores_match_reference_on_edge_cases(spark, model):
    rows = make_edge_case_documents() + [
        (20 + n, "very common pair " + generate_prose(n, 80, 30)) for n in range(20)
    ]
    scored_df = score_documents(documents(spark, rows), model=model)
    assert_rows_equal(
        collect_sorted_rows(scored_df, *SCORE_COLUMNS),
        plain.backoff_rows(rows, None, model.order),
    )


def test_counts_come_from_count_table_even_within_one_block(spark, monkeypatch):
    docs_df = documents(spark, [(1, "a b c"), (2, "a b c")]).coalesce(1)
    original_count_table = backoff._count_table
    assert collect_sorted_rows(
        score_documents(docs_df, model=SINGLE_PASS_BACKOFF), "n_unknown"
    ) == [(0,), (0,)]
    monkeypatch.setattr(
        backoff,
        "_count_table",
        lambda ngrams_df: original_count_table(ngrams_df).limit(0),
    )
    assert collect_sorted_rows(
        score_documents(docs_df, model=SINGLE_PASS_BACKOFF), "n_unknown"
    ) == [(3,), (3,)]


def test_handles_empty_input_and_documents_without_words(spark):
    empty_df = documents(spark, [])
    assert score_documents(empty_df, model=SINGLE_PASS_BACKOFF).isEmpty()
    no_words_df = score_documents(
        documents(spark, [(1, None), (2, "?")]), model=SINGLE_PASS_BACKOFF
    )
    assert collect_sorted_rows(no_words_df, "log10_score") == [(0.0,), (0.0,)]
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]), empty_df, SINGLE_PASS_BACKOFF
    )
    assert_rows_equal(
        collect_sorted_rows(untrained_df, *SCORE_COLUMNS),
        plain.backoff_rows([(1, "a b")], [], 3),
    )


def test_shuffling_held_out_text_increases_perplexity(spark):
    rng = random.Random(0)
    phrases = [generate_prose(seed, 6) for seed in range(40)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(31)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    held_out_df = documents(spark, [(0, texts[0]), (1, shuffled_text)])
    scored_df = score_documents(
        held_out_df, documents(spark, list(enumerate(texts[1:]))), SINGLE_PASS_BACKOFF
    )
    (_, original_perplexity), (_, shuffled_perplexity) = collect_sorted_rows(
        scored_df, "doc_id", "perplexity"
    )
    assert 10 * original_perplexity < shuffled_perplexity


def test_corpus_scores_match_reference(spark, data_dir):
    expected = plain.backoff_rows(
        read_table_rows(data_dir, "documents", "doc_id", "text"), None, 3
    )
    assert_rows_equal(
        collect_sorted_rows(queries.backoff_scores(spark, data_dir), *SCORE_COLUMNS),
        expected,
    )
