"""Test that per-document token counts read from flat files match the tokenizer's counts."""

from __future__ import annotations

from tokenizers import Tokenizer

from kerbscope.llm.corpus import load_word_vocabulary
from kerbscope.llm.flat_files import count_written_tokens, write_flat_files
from kerbscope.llm.tokenizing import tokenizer_path
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    read_table_rows,
)


def test_token_counts_match_tokenizer_and_ignore_failed_task_output(
    spark, data_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    eos_id = tokenizer.token_to_id("<|endoftext|>")
    vocabulary = load_word_vocabulary(None, True)
    rows = make_edge_case_documents() + read_table_rows(
        data_dir, "documents", "doc_id", "text"
    )
    written_df = write_flat_files(
        documents(spark, rows), str(tmp_path), vocabulary, eos_id
    )
    (tmp_path / "left by a lost task.bin").write_bytes(eos_id.to_bytes(2, "little"))
    assert to_multiset(
        count_written_tokens(written_df, str(tmp_path), eos_id)
    ) == to_multiset(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)), True)
        for doc_id, text in rows
    )
