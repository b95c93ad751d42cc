"""Test that token IDs match the `tokenizers` library and that packing preserves every token."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from kerbscope.llm import queries, tokenizing
from kerbscope.llm.packing import (
    BestFitPacker,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from kerbscope.llm.tokenizing import Vocabulary, tokenizer_path
from tests.llm import plain
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"aZé1字😀.,!'#  \n\n\t\r\x85\xa0 　́Σİ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def assert_packed_without_gaps(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) / math.ceil(sum(sequence_lengths.values()) / capacity)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(name, specials_as_text):
    vocabulary = Vocabulary(tokenizer_path(name), specials_as_text)
    encoder = vocabulary.encoder()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    assert vocabulary.by_words

    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
            | st.text()
        )
    )
    @settings(max_examples=300, deadline=None)
    def assert_ids_match(texts):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode_texts(encoder, texts) == [encoding.ids for encoding in expected]

    assert_ids_match()


def test_cache_eviction_does_not_change_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_WORDS", 50)
    encoder = vocabulary.encoder()
    for text in (generate_prose(seed, 200) for seed in range(6)):
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "other.json"))
    tokenizer.no_truncation()
    vocabulary = Vocabulary(str(tmp_path / "other.json"))
    text = generate_prose(0, 100)
    assert not vocabulary.by_words
    assert encode_texts(vocabulary.encoder(), [text]) == [tokenizer.encode(text).ids]


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_packer_uses_best_fit_and_closes_fullest_bin_first(lengths, max_open_bins):
    packer, free_capacities, bin_sizes = (
        BestFitPacker(12, max_open_bins),
        [],
        defaultdict(int),
    )
    for length in lengths:
        remaining = min(
            (capacity for capacity in free_capacities if capacity >= length), default=12
        )
        if remaining < 12:
            free_capacities.remove(remaining)
        elif len(free_capacities) == max_open_bins:
            free_capacities.remove(min(free_capacities))
        free_capacities += [remaining - length] * (remaining > length)
        bin_id, offset = packer.place(length)
        assert offset == 12 - remaining == bin_sizes[bin_id]
        bin_sizes[bin_id] += length


def test_splits_and_packs_edge_case_documents_without_losing_tokens(
    spark, vocabulary, ids_of
):
    rows = make_edge_case_documents()
    config = PackingConfig(capacity=128, open_bins=2, shard_documents=5)
    packed_df = pack_documents(documents(spark, rows), vocabulary, config)
    pieces = packed_df.collect()
    assert to_multiset(
        (r.doc_id, r.piece, r.start, r.length, bytes(r.token_ids)) for r in pieces
    ) == to_multiset(
        (doc_id, piece_index, start, len(ids), plain.ids_to_bytes(ids))
        for doc_id, text in rows
        for piece_index, start, ids in plain.split_into_pieces([*ids_of(text), 2], 128)
    )
    assert_packed_without_gaps(pieces, 128)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id

    reordered_df = pack_documents(
        documents(spark, rows[::-1]).coalesce(1), vocabulary, config
    )
    assert to_multiset(reordered_df) == to_multiset(pieces)


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert assemble_sequences(
        pack_documents(documents(spark, []), vocabulary)
    ).isEmpty()


def test_corpus_packing_is_near_optimal(spark, data_dir, ids_of):
    pieces = queries.best_fit_packing(spark, data_dir).collect()
    assert to_multiset(row[:5] for row in pieces) == to_multiset(
        (doc_id, piece_index, start, len(ids), plain.checksum(ids))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
        for piece_index, start, ids in plain.split_into_pieces([*ids_of(text), 2], 1024)
    )
    assert assert_packed_without_gaps(pieces, 1024) < 1.01
