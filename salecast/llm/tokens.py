"""Batch text tokenization using a ``tokenizers`` definition file."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salecast.llm.arrays import lengths_to_bounds, concat_ranges
from salecast.llm.words import CASE_PRESERVING, hash_words, split_words

REMEMBERED_IDS = 8_000_000
WORDS_PER_CALL = 200
# Separator for words encoded in one call. If any word produces the separator's id, each word is encoded individually.
DIVIDER = "^"
SPACING_PROBE = "It's  a\tTest,\n\nof 12 wörds \r\n(and\x0bmore\x0c). "


class TokenEncoder:
    """Encodes texts as token ids, without added special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so each distinct word
    is encoded once and cached by hash. This is about 10x faster than the full-text encoding other tokenizers require.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.divider = self._ids(DIVIDER)
        per_word_ids = [
            token for word in SPACING_PROBE.split() for token in self._ids(word)
        ]
        self.drops_spacing = len(self.divider) == 1 and per_word_ids == self._ids(
            SPACING_PROBE
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text bounds. Null texts produce no tokens."""
        if not self.drops_spacing:
            return _to_ragged_array(
                [self._ids(text or "") for text in texts.to_pylist()]
            )
        words = split_words(texts, CASE_PRESERVING)
        entries = self._entries(words.vocabulary)
        starts = self.starts[entries][words.codes]
        lengths = self.lengths[entries][words.codes]
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        keys, first_indices, inverse = np.unique(
            hash_words(words), return_index=True, return_inverse=True
        )
        positions = self.keys.searchsorted(keys)
        is_new = positions == self.keys.searchsorted(keys, "right")
        new_words = words.take(first_indices[is_new]).to_numpy(zero_copy_only=False)
        parts = [
            self._encode_words(part)
            for part in np.array_split(new_words, len(new_words) // WORDS_PER_CALL + 1)
        ]
        lengths = np.concatenate([np.diff(bounds) for _, bounds in parts])
        self.keys = np.insert(self.keys, positions[is_new], keys[is_new])
        self.starts = np.insert(
            self.starts,
            positions[is_new],
            len(self.ids) + lengths_to_bounds(lengths)[:-1],
        )
        self.lengths = np.insert(self.lengths, positions[is_new], lengths)
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])
        return (positions + lengths_to_bounds(is_new)[:-1])[inverse]

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joined = (
            f" {DIVIDER} ".encode().join([b"", *words, b""]).decode(errors="replace")
        )
        ids = np.array(self._ids(joined), np.uint32)
        separator_indices = np.flatnonzero(ids == self.divider[0])
        if len(separator_indices) != len(words) + 1:
            return _to_ragged_array(
                [self._ids(word.decode(errors="replace")) for word in words]
            )
        return np.delete(ids, separator_indices), separator_indices - np.arange(
            len(separator_indices)
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self.keys, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int32)


def _to_ragged_array(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(rows), np.uint32), lengths_to_bounds(
        [len(row) for row in rows]
    )
