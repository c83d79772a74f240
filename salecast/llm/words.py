"""Vectorized word splitting, shingling and MinHash for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from salecast.llm.arrays import (
    lengths_to_bounds,
    mix,
    concat_ranges,
    row_sums,
    to_binary_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

# Translation tables that map each UTF-8 byte to its normalised value, or to a space if it is a word delimiter.
CASE_PRESERVING = bytes(SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256))
LOWER_CASE = CASE_PRESERVING.lower()
LETTERS = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in LOWER_CASE
)
LETTERS_AND_DIGITS = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in LOWER_CASE
)

# UTF-8 lead byte and sequence length for U+0080 to U+00BF and U+2000 to U+2FFF: typographic spaces, quotes and symbols.
SYMBOL_ENCODINGS = ((0xC2, 2), (0xE2, 3))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: ``codes`` index ``vocabulary``; ``bounds`` delimit each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_words(self.vocabulary)[self.codes]

    def byte_span(self, text_index: int, first: int, last: int) -> np.ndarray:
        """Return the start and end byte offsets, within a text, of words ``first`` through ``last``."""
        spans = self.edges[self.bounds[text_index] : self.bounds[text_index + 1]]
        return (
            np.array([spans[first, 0], spans[min(last, len(spans) - 1), 1]])
            - self.text_starts[text_index]
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(
    texts: pa.Array, translation_table: bytes = LOWER_CASE, drop_symbols: bool = False
) -> Words:
    """Split texts on bytes that ``translation_table`` maps to a space, and optionally on non-ASCII symbols."""
    raw = encode_utf8(texts)
    data = np.frombuffer(
        bytearray(b" ").join([b"", *raw, b""]).translate(translation_table), np.uint8
    )
    for lead_byte, length in SYMBOL_ENCODINGS if drop_symbols else ():
        data.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
            SPACE,
            mode="clip",
        )
    in_word = data != SPACE
    spans = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    words = to_binary_array(
        data[in_word], lengths_to_bounds(spans[:, 1] - spans[:, 0])
    ).dictionary_encode()
    text_starts = lengths_to_bounds([len(text) + 1 for text in raw])
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        spans[:, 0].searchsorted(text_starts),
        spans,
        text_starts,
    )


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``size``-word shingles, in order, and per-text bounds.

    A non-empty text with fewer than ``size`` words produces a single shingle.
    """
    counts = np.diff(words.bounds)
    starts = lengths_to_bounds(np.maximum(counts, size))
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes()
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset + len(hashes)]
    lengths = np.maximum(counts - size + 1, counts > 0)
    return mix(hashes[concat_ranges(starts[:-1], lengths)]), lengths_to_bounds(lengths)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes and per-text bounds, lowercasing ASCII letters first."""
    hashes, bounds = shingles(split_words(texts), size)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], lengths_to_bounds(row_sums(is_first[:-1], bounds))


def minhash_bands(
    hashes: np.ndarray, bounds: np.ndarray, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute ``n_bands`` LSH keys per shingle set, each combining ``rows_per_band`` MinHash values.

    Sets with Jaccard similarity ``s`` collide in a band with probability ``s ** rows_per_band``. Keys differ across
    bands.
    """
    non_empty = bounds[1:] > bounds[:-1]
    starts = bounds[:-1][non_empty]
    hashes = hashes.astype(np.uint32)
    multipliers = (
        mix(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.empty((n_bands * rows_per_band, len(starts)), np.uint32)
    permuted = np.empty_like(hashes)
    for multiplier, min_hashes in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=min_hashes
        )
    band_hashes = mix(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
    for row in range(rows_per_band):
        band_hashes = mix(band_hashes + signatures[row::rows_per_band])
    keys = np.zeros((len(non_empty), n_bands), np.uint64)
    keys[non_empty] = band_hashes.T
    return keys
