"""Tokenize text with a ``tokenizers`` library file, caching the ids of each distinct word."""

from __future__ import annotations

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbscope.llm.arrays import (
    to_binary_array,
    offsets_from_lengths,
    to_list_array,
    to_utf8_buffer,
)

_MOST_WORDS = 1_000_000
_TEXTS_PER_BATCH = 64

# Uncached words are encoded in rows of this size, each word followed by a rare separator word.
_WORDS_PER_ROW = 32
_WORD_SEPARATOR = " ^"

# Byte classes. Classes from _VISIBLE upwards start a non-whitespace character.
_SPACE, _LINE_BREAK, _VISIBLE, _LETTER, _STOP = range(1, 6)
_CHAR_CLASSES = {
    ord(" "): _SPACE,
    ord("\n"): _LINE_BREAK,
    **dict.fromkeys(
        [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)], _VISIBLE
    ),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b",.;:!?", _STOP),
}
_CHAR_CLASS_TABLE = bytes(_CHAR_CLASSES.get(byte, 0) for byte in range(256))

# Covers every kind of boundary at which _split_words splits.
_PROBE_TEXT = "It's one,  two: 3 \n (é)!\nNext?\nline; a.b\t c...\n\n 'd ?! 字 ."


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Vocabulary:
    """A tokenizer definition that is serialized with tasks, so executors need no local file.

    As in the library, a special token's string inside a text is encoded as that token's id, unless
    ``specials_as_text`` is set. Truncation and padding are always disabled.
    """

    def __init__(self, path: str, specials_as_text: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._specials_as_text = specials_as_text
        tokenizer = self._tokenizer()
        self.size = max(tokenizer.get_vocab().values()) + 1
        self.by_words = _respects_word_boundaries(tokenizer)

    def encoder(self) -> Encoder:
        """Create an encoder. Reuse it for all the texts of one task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self._tokenizer(), self.by_words)

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer


class Encoder:
    """Produces exactly the same ids as tokenizing whole texts, several times faster.

    Most words in a corpus are repeats, so their ids are copied from a bounded cache.
    """

    def __init__(self, tokenizer: Tokenizer, by_words: bool) -> None:
        self._tokenizer = tokenizer
        self._by_words = by_words
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = self._encode_each(self._words)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as 32-bit ids and offsets, appending ``end_id`` to each if given."""
        ids, offsets = (
            self._encode_words(texts) if self._by_words else self._encode_each(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_words(texts)
        cache_indices = self._memorise(words)
        ids, offsets = _take_rows(self._ids, self._bounds, cache_indices)
        return ids, offsets[text_offsets]

    def _memorise(self, words: pa.Array) -> np.ndarray:
        """Add new words to the cache and return the cache index of every word."""
        if len(self._words) > _MOST_WORDS or self._words.nbytes > 32 * _MOST_WORDS:
            # Frequent words appear early, so keep the oldest entries and evict the rest.
            self._words = self._words[: len(self._words) // 4]
            self._bounds = self._bounds[: len(self._words) + 1]
            self._ids = self._ids[: self._bounds[-1]]
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids, offsets = self._encode_new(dict_encoded.dictionary[num_cached:])
        self._words = dict_encoded.dictionary
        self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return dict_encoded.indices[num_cached:].to_numpy()

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but join space-prefixed words to amortise per-text overhead."""
        is_spaced = pc.match_substring_regex(words, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        spaced = pc.binary_join_element_wise(
            words.filter(is_spaced), "", _WORD_SEPARATOR
        )
        rows = to_list_array(
            spaced, np.append(np.arange(0, len(spaced), _WORDS_PER_ROW), len(spaced))
        )
        ids, _ = self._encode_each(pc.binary_join(rows, ""))
        separator_ids, _ = self._encode_each(pa.array([_WORD_SEPARATOR]))
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(spaced):
            return self._encode_each(words)
        other_ids, other_offsets = self._encode_each(words.filter(~is_spaced))
        offsets = [
            [0],
            ends - np.arange(len(ends)),
            len(ids) - len(ends) + other_offsets[1:],
        ]
        indices = (
            np.where(is_spaced, np.cumsum(is_spaced), len(ends) + np.cumsum(~is_spaced))
            - 1
        )
        ids = np.concatenate([np.delete(ids, ends), other_ids])
        return _take_rows(ids, np.concatenate(offsets), indices)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[start : start + _TEXTS_PER_BATCH].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            rows = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(rows), "<u4"))
            lengths += map(len, rows)
        return np.concatenate(ids), offsets_from_lengths(
            np.array(lengths, dtype=np.int64)
        )


def _take_rows(
    ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    selected = to_list_array(ids, offsets).take(rows)
    return selected.values.to_numpy(), selected.offsets.to_numpy().astype(np.int64)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of words, each with its leading space, and punctuation."""
    data, offsets = to_utf8_buffer(texts)
    classes = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[:-2] = (classes[:-1] == _SPACE) & (classes[1:] >= _VISIBLE)
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
    is_boundary[2:-1] |= (
        (classes[:-2] == _STOP)
        & (classes[1:-1] == _LINE_BREAK)
        & (classes[2:] == _LETTER)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(np.frombuffer(data, np.uint8), boundaries).view(pa.string())
    return words, np.searchsorted(boundaries, offsets)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits wherever ``_split_words`` does, so that no id changes."""

    def split_text(text: str) -> list[str]:
        return _split_words(pa.array([text]))[0].to_pylist()

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.pre_tokenizer is not None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(len(split_text(f"{token.content}a")) == 1 for token in added_tokens)
        and pre_tokenize(_PROBE_TEXT)
        == [part for word in split_text(_PROBE_TEXT) for part in pre_tokenize(word)]
    )
