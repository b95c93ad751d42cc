"""Compute digests of formatted windows to validate them against their source conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kerbscope.llm.batches import Batches, map_texts
from kerbscope.llm.chat_template import ChatTemplate
from kerbscope.llm.chat_windows import parse_windows

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 4096


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one digest row per conversation, using only its windows' texts and loss masks.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes all text covered by the loss mask. Hashing is sequential, so a
    conversation's windows stream through a single task, but are never all held in memory. Null ids
    are treated as one conversation, and empty input returns no rows.
    """
    parsed = parse_windows(windows, template).selectExpr(
        "conv_id",
        "first_turn",
        r"array_join(transform(new_turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS text",
        "array_join(targets, '') AS loss",
        "size(new_turns) AS n_turns",
        "length(text) AS formatted_chars",
    )
    ordered = parsed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_texts(ordered, _digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_batches(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        turns_hash.update(window["text"].encode())
        loss_hash.update(window["loss"].encode())
        window |= {"loss_chars": len(window["loss"]), "n_windows": 1}
        totals = {name: total + window[name] for name, total in totals.items()}
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **hashes}
