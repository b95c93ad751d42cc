"""Split conversations into training windows that fit a token budget.

Spans of whole turns are chosen using prefix sums of their token counts. Every window retains the
system turn and repeats a limited history, and the loss mask covers a response only in the window
where it first appears. Turns are shuffled once, by conversation; oversized conversations are first
split into segments using the same prefix sums.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbscope.functions import literals
from kerbscope.llm.batches import map_texts
from kerbscope.llm.chat_template import ChatTemplate
from kerbscope.llm.inputs import with_normalized_inputs
from kerbscope.llm.tokenizing import Vocabulary
from kerbscope.operators.frames import (
    aggregate,
    assign,
    group_key,
    materialise,
    row_count,
)
from kerbscope.operators.joins import lookup_join
from kerbscope.operators.ordering import order_groups

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "n_new": pa.int32(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_WINDOWS_PER_BATCH = 256
_TURN_ORDER = ("turn IS NULL", "turn", "role", "text")


@dataclass(frozen=True)
class ChatFormat:
    """Token limits for a window and its repeated history, plus the system and target roles.

    A conversation starts a new window at least once every ``segment_windows * budget`` tokens.
    """

    budget: int = 2048
    history: int = 512
    system_role: str = "system"
    target_role: str = "assistant"
    template: ChatTemplate = ChatTemplate()
    segment_windows: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.budget or self.segment_windows < 1:
            raise ValueError(
                "The history must be shorter than the budget, and segments positive."
            )


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A window's ``text`` holds ``n_repeated`` earlier turns followed by ``n_new`` new turns, starting
    at the zero-based turn index ``first_turn``. ``loss_spans`` are the end-exclusive code point
    ranges of the new target texts. Turns are never truncated or dropped: one that does not fit
    alongside the system turn gets its own window, flagged ``over_budget``.

    A system turn is retained only if it opens the conversation. A null role or text is treated as
    empty, null ids form one conversation, null turn numbers sort last, and ties are broken by role
    and text. Duplicate rows are preserved, other columns are ignored, and empty input returns no
    windows.
    """

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        for _, segment in groupby(rows, itemgetter("conv_id", "segment")):
            buffer += _build_segment_windows(list(segment), config)
            if len(buffer) >= _WINDOWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _WINDOW_SCHEMA)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, _WINDOW_SCHEMA)

    segments = _assign_segments(
        _render_turns(turns, config.template), vocabulary, config
    )
    sort_cols = map(F.expr, ["conv_id", "segment", "place", *_TURN_ORDER])
    segments = segments.repartition("conv_id", "segment").sortWithinPartitions(
        *sort_cols
    )
    formatted = map_texts(segments, build_windows, from_arrow_schema(_WINDOW_SCHEMA))
    return assign(formatted, over_budget=f"n_tokens > {config.budget}")


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window's text, adding its ``new_turns`` and the ``targets`` in its loss spans."""
    target_expr = template.unescape(
        "substring(text, span.start + 1, span.end - span.start)"
    )
    return assign(
        windows,
        new_turns=f"filter({template.turns('text')}, (turn, place) -> place >= n_repeated)",
        targets=f"transform(loss_spans, span -> {target_expr})",
    )


def choose_window_spans(
    token_counts: Sequence[int],
    is_target: Sequence[bool],
    new_start: int,
    room: int,
    history: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(history_start, new_start, end)`` turn indices per window, from ``new_start`` onward.

    Every window but the last ends on a target turn if possible, to keep prompts with responses.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    while new_start < len(token_counts):
        max_end = max(
            bisect_right(prefix_sums, prefix_sums[new_start] + room) - 1, new_start + 1
        )
        min_end = next(
            (i + 1 for i in range(new_start, max_end) if is_target[i]), new_start + 1
        )
        history_budget = max(
            0, min(history, room - (prefix_sums[min_end] - prefix_sums[new_start]))
        )
        history_start = bisect_left(
            prefix_sums, prefix_sums[new_start] - history_budget
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + room) - 1, min_end
        )
        if end < len(token_counts):
            end = next((i for i in range(end, new_start, -1) if is_target[i - 1]), end)
        yield history_start, new_start, end
        new_start = end


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Escape each turn's ``text`` and add its template header as ``head``."""
    turns = with_normalized_inputs(
        turns, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    role = "coalesce(role, '')"
    return turns.selectExpr(
        f"{group_key(['conv_id'])} AS conversation",
        "conv_id",
        "turn",
        f"{role} AS role",
        f"{template.head(role)} AS head",
        f"{template.escape('text')} AS text",
    )


def _assign_segments(
    rendered: DataFrame, vocabulary: Vocabulary, config: ChatFormat
) -> DataFrame:
    """Add each turn's ``tokens`` count and its ``segment``, based on the preceding token count.

    A token is at least one byte, so a conversation whose rendered size in bytes, including
    delimiters, is within the segment token limit is a single segment and skips the prefix sums.
    """
    turn_bytes = f"octet_length(head) + octet_length(text) + {len(config.template.tail.encode())}"
    sizes = aggregate(rendered, ["conversation"], size=f"sum({turn_bytes})")
    oversized = materialise(
        sizes.where(f"size > {config.budget * config.segment_windows}")
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            parts = batch["head"], batch["text"], config.template.tail
            _, offsets = encoder.encode(pc.binary_join_element_wise(*parts, ""))
            yield batch.append_column("tokens", pa.array(np.diff(offsets)))

    def filter_and_count_tokens(how: str) -> DataFrame:
        filtered = lookup_join(rendered, oversized, ["conversation"], how)
        return map_texts(filtered, count_tokens, assign(filtered, tokens="0L").schema)

    segments = assign(
        filter_and_count_tokens("anti"),
        segment="0L",
        place="bigint(NULL)",
        is_new="true",
    )
    if row_count(oversized):
        segments = segments.union(
            _cut(materialise(filter_and_count_tokens("semi")), config).select(
                segments.columns
            )
        )
    return segments.drop("conversation")


def _cut(turns: DataFrame, config: ChatFormat) -> DataFrame:
    """Number and segment the turns, copying in those each segment's first window may repeat."""
    segment_size = config.budget * config.segment_windows
    ordered = order_groups(turns, ["conv_id"], _TURN_ORDER, row_count(turns))
    turns = assign(
        ordered.running_sums(place="1", through="tokens").result(),
        segment=f"(through - tokens) div {segment_size}",
        is_system=f"place = 1 AND role = {literals.text(config.system_role)}",
        is_new="true",
    )
    turns = materialise(turns)
    near_segment_end = f"NOT is_system AND (through - tokens) % {segment_size} >= {segment_size - config.history}"
    history_turns = assign(turns.where(near_segment_end), segment="segment + 1")
    later_segments = (
        turns.where("segment > 0").select("conversation", "segment").distinct()
    )
    system_turns = (
        turns.where("is_system").drop("segment").join(later_segments, "conversation")
    )
    return turns.unionByName(
        assign(history_turns.unionByName(system_turns), is_new="false")
    )


def _build_segment_windows(turns: list[dict], config: ChatFormat) -> Iterator[dict]:
    for position, turn in enumerate(turns, start=1):
        turn["place"] = turn["place"] or position
    system_turns = (
        turns[:1]
        if (turns[0]["place"], turns[0]["role"]) == (1, config.system_role)
        else []
    )
    body = turns[len(system_turns) :]
    new_system_turns = system_turns if turns[0]["is_new"] else []
    if new_system_turns and not body:
        yield _window([], new_system_turns, config)
    for history_start, new_start, end in choose_window_spans(
        [turn["tokens"] for turn in body],
        [turn["role"] == config.target_role for turn in body],
        sum(not turn["is_new"] for turn in body),
        config.budget - sum(turn["tokens"] for turn in system_turns),
        config.history,
    ):
        if new_system_turns and new_start == 0:
            yield _window([], new_system_turns + body[:end], config)
        else:
            yield _window(
                system_turns + body[history_start:new_start],
                body[new_start:end],
                config,
            )


def _window(
    repeated_turns: list[dict], new_turns: list[dict], config: ChatFormat
) -> dict:
    parts = [
        (turn["head"], turn["text"], config.template.tail)
        for turn in repeated_turns + new_turns
    ]
    end_offsets = list(accumulate(map(len, chain(*parts))))[3 * len(repeated_turns) :]
    spans = zip(new_turns, end_offsets[::3], end_offsets[1::3])
    return {
        "conv_id": new_turns[0]["conv_id"],
        "first_turn": new_turns[0]["place"] - 1,
        "n_repeated": len(repeated_turns),
        "n_new": len(new_turns),
        "n_tokens": sum(turn["tokens"] for turn in repeated_turns + new_turns),
        "text": "".join(chain(*parts)),
        "loss_spans": [
            (start, end) for t, start, end in spans if t["role"] == config.target_role
        ],
    }
