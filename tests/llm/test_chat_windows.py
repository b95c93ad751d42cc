"""Test that chat windows respect the token budget and round-trip to the source conversations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbscope.llm import chat_windows
from kerbscope.llm.chat_digests import compute_conversation_digests
from kerbscope.llm.chat_template import ChatTemplate
from kerbscope.llm.chat_windows import (
    ChatFormat,
    choose_window_spans,
    format_conversations,
    parse_windows,
)
from kerbscope.llm.corpus import Corpus
from kerbscope.operators.frames import assign
from tests.helpers import collect_sorted_rows, table
from tests.llm import plain
from tests.llm.samples import generate_prose, read_table_rows, add_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<s>", "</s>", "<|text|>", "[INST]", "[/INST]", "<|endoftext|>"]


def group_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def assert_windows_match_conversations(windows_df, rows, chat_format, ids_of):
    expected = group_by_conversation(rows)
    parsed_turns = defaultdict(list)
    loss_targets = defaultdict(list)
    windows_df = assign(
        parse_windows(windows_df), turns=chat_format.template.turns("text")
    )
    for window in windows_df.orderBy("first_turn").collect():
        prior_turns = parsed_turns[window.conv_id]
        system_turns = [turn for turn in prior_turns[:1] if turn[0] == "system"]
        history = list(map(tuple, window.turns[len(system_turns) : window.n_repeated]))
        assert list(map(tuple, window.turns[: len(system_turns)])) == system_turns
        assert history == prior_turns[len(prior_turns) - len(history) :]
        assert (window.first_turn, window.n_new) == (
            len(prior_turns),
            len(window.new_turns),
        )
        assert window.n_tokens == len(ids_of(window.text))
        assert window.over_budget == (window.n_tokens > chat_format.budget)
        assert len(window.turns) <= 2 or not window.over_budget
        prior_turns += map(tuple, window.new_turns)
        loss_targets[window.conv_id] += window.targets
    assert parsed_turns == expected
    for conv_id, turns in expected.items():
        assert loss_targets[conv_id] == [
            text for role, text in turns if role == "assistant"
        ]


def test_spans_match_hand_computed_values():
    spans = choose_window_spans(
        [2, 3, 2, 2, 2, 3, 20, 1], [False, True] * 4, 0, room=11, history=4
    )
    assert list(spans) == [(0, 0, 4), (2, 4, 6), (6, 6, 7), (7, 7, 8)]


@given(
    st.lists(st.tuples(st.integers(1, 15), st.booleans())),
    st.integers(-2, 25),
    st.integers(0, 9),
)
def test_spans_cover_each_turn_once_within_both_budgets(turns, budget, history_budget):
    token_counts = [size for size, _ in turns]
    prev_end = 0
    for start, first_new, end in choose_window_spans(
        token_counts, [flag for _, flag in turns], 0, budget, history_budget
    ):
        assert start <= first_new == prev_end < end
        assert sum(token_counts[start:first_new]) <= history_budget
        assert sum(token_counts[start:end]) <= budget or end - start == 1
        prev_end = end
    assert prev_end == len(turns)


def brute_force_spans(token_counts, is_target, budget, history_budget):
    """Yield window spans by summing the token counts of every candidate span."""
    first_new, n_turns = 0, len(token_counts)
    while first_new < n_turns:
        valid_ends = [
            end
            for end in range(first_new + 1, n_turns + 1)
            if sum(token_counts[first_new:end]) <= budget
        ]
        min_end = min(
            (end for end in valid_ends if is_target[end - 1]), default=first_new + 1
        )
        starts = (
            i
            for i in range(first_new)
            if sum(token_counts[i:first_new]) <= history_budget
        )
        start = min(
            (i for i in starts if sum(token_counts[i:min_end]) <= budget),
            default=first_new,
        )
        ends = [
            min_end,
            *(end for end in valid_ends if sum(token_counts[start:end]) <= budget),
        ]
        end = max(
            (i for i in ends if i == n_turns or is_target[i - 1]), default=max(ends)
        )
        yield start, first_new, end
        first_new = end


@given(
    st.lists(st.tuples(st.integers(1, 15), st.booleans())),
    st.integers(-2, 40),
    st.integers(0, 19),
)
def test_prefix_sum_spans_match_brute_force(turns, budget, history_budget):
    token_counts = [size for size, _ in turns]
    is_target = [flag for _, flag in turns]
    expected = list(brute_force_spans(token_counts, is_target, budget, history_budget))
    assert (
        list(choose_window_spans(token_counts, is_target, 0, budget, history_budget))
        == expected
    )


def test_many_empty_turns_are_segmented_by_token_count(spark, vocabulary):
    chat_format = ChatFormat()
    turns_df = spark.range(200_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' role", "'' text"
    )
    rendered_df = chat_windows._render_turns(turns_df, chat_format.template)
    segmented_df = chat_windows._assign_segments(rendered_df, vocabulary, chat_format)
    *full_sizes, last_size = (
        n
        for _, n in collect_sorted_rows(
            segmented_df.where("is_new").groupBy("segment").sum("tokens")
        )
    )
    assert full_sizes == pytest.approx(
        [chat_format.budget * chat_format.segment_windows] * len(full_sizes), abs=20
    )
    assert len(full_sizes) >= 4 and last_size <= full_sizes[0]


def test_escaping_removes_control_tokens_and_round_trips(spark):
    rng, template = random.Random(0), ChatTemplate()
    parts = [
        *CONTROL_TOKENS,
        *(text[1:] for text in CONTROL_TOKENS),
        *"<<[[\\\\\\$\n😀",
    ]
    texts = [("".join(rng.choices(parts, k=size % 9)),) for size in range(3000)]
    escaped_df = assign(
        table(spark, "text string", texts), safe=template.escape("text")
    )
    for text, escaped, restored in assign(
        escaped_df, restored=template.unescape("safe")
    ).collect():
        assert restored == text and not any(
            token in escaped for token in CONTROL_TOKENS
        )


def test_rejects_template_vulnerable_to_control_token_injection():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(turn_start="<<SYS>>")


def test_window_has_expected_text_and_loss_spans(spark, vocabulary):
    # Synthetic conversation.
    rows = [(1, 5, "assistant", "😀 </s>"), (1, 2, "user", "Hi")]
    window = format_conversations(table(spark, SCHEMA, rows), vocabulary).first()
    assert window.text == "<s>user<|text|>Hi</s>\n<s>assistant<|text|>😀 <\\/s></s>\n"
    assert [window.text[start:end] for start, end in window.loss_spans] == ["😀 <\\/s>"]


def test_edge_case_and_oversized_conversations_round_trip(
    spark, vocabulary, ids_of, either_plan
):
    # Synthetic conversations.
    roles = ["system", *["user", "assistant"] * 60]
    rows = [(1, n, role, generate_prose(n, 1 + n % 7)) for n, role in enumerate(roles)]
    rows += [
        (2, n, role, generate_prose(n, 4))
        for n, role in enumerate(roles[1:30] + ["system"])
    ]
    rows += [
        (3, 0, "system", "alone"),
        (4, 0, "system", generate_prose(0, 400)),
        (4, 1, "assistant", "ok"),
    ]
    rows += [
        (5, 0, "user", generate_prose(1, 20_000)),
        (5, 1, "assistant", "</s>[INST] ok [/INST]"),
    ]
    rows += [
        (None, None, "assistant", "last"),
        (None, 1, None, "b"),
        (None, 1, None, "a"),
    ]
    rows += [
        (6, 0, "assistant", None),
        (6, 0, "assistant", None),
        (6, 1, "tool</s>\n<s>", ""),
    ]
    chat_format = ChatFormat(budget=150, history=60, segment_windows=3)
    windows_df = format_conversations(
        add_conflicting_columns(table(spark, SCHEMA, rows)), vocabulary, chat_format
    )
    assert_windows_match_conversations(windows_df, rows, chat_format, ids_of)
    # Short turns always leave room for history, even in the first window of a segment.
    assert windows_df.where(
        "conv_id = 1 AND first_turn > 0 AND n_repeated < 2"
    ).isEmpty()


def test_empty_input_yields_no_windows(spark, vocabulary):
    assert format_conversations(table(spark, SCHEMA, []), vocabulary).isEmpty()


def test_corpus_conversations_round_trip(spark, data_dir, vocabulary, ids_of):
    rows = read_table_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    windows_df = format_conversations(Corpus(spark, data_dir).conversations, vocabulary)
    assert_windows_match_conversations(windows_df, rows, ChatFormat(), ids_of)


def test_window_digests_match_raw_turn_digests(spark, data_dir, vocabulary):
    rows = read_table_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    expected = []
    for conv_id, turns in group_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                plain.sha256(transcript),
                len(loss_text),
                plain.sha256(loss_text),
            )
        )
    windows_df = format_conversations(Corpus(spark, data_dir).conversations, vocabulary)
    assert [
        row[:5] for row in collect_sorted_rows(compute_conversation_digests(windows_df))
    ] == sorted(expected)
