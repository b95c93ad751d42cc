"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from kerbscope.llm.corpus import load_byte_vocabulary
from kerbscope.llm.tokenizing import Vocabulary, tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_byte_vocabulary()


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that gets a whole text's token ids directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
