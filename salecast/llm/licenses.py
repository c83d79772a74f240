"""Detect license notices anywhere in a text: retrieve candidates with MinHash LSH, then verify them by containment.

Notices of similar length share an index. Its sliding windows are two strides long and advance by one stride, so any
passage up to one stride long fits entirely within a window. A window that meets a notice's containment threshold has
a known minimum Jaccard similarity to it, and the index uses enough bands to make a collision almost certain at that
similarity.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, get, size, sort_array

from salecast.llm import arrays
from salecast.llm.license_notices import NOTICES
from salecast.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    minhash_bands,
    shingles,
    split_words,
    encode_utf8,
)

SHINGLE_WORDS = 3
BAND_ROWS = 2
# Allow a passage to be longer than its notice by this factor, to tolerate inserted words.
WINDOW_SCALE = 1.25
WINDOWS_PER_BATCH = 2000

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return ``(doc_id, license, licenses, n_matches, matches)`` for each ``(doc_id, text)`` row, without a shuffle.

    A match is a passage containing at least ``min_containment`` of a notice's three-word shingles, ignoring ASCII
    case, punctuation and line breaks. It spans code points ``[start, end)`` and is missed with probability at most
    ``miss_probability``. Overlapping matches are resolved by highest score (matched minus missing shingles), then
    highest containment, then license name. ``matches`` is sorted in that order, ``license`` is the top match's
    license, and ``licenses`` lists the distinct licenses sorted by name.

    Null or empty text yields no matches and a null license. Rows are processed independently, so null and duplicate
    ids pass through. Other columns are ignored.
    """
    scanner = LicenseScanner(notices, min_containment, miss_probability)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": scanner.matches(batch["text"])}
            )

    schema = "doc_id long, matches array<struct<license string, containment double, start long, end long>>"
    scanned = documents.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).mapInArrow(scan, schema)
    return scanned.select(
        "doc_id",
        get("matches.license", 0).alias("license"),
        sort_array(array_distinct("matches.license")).alias("licenses"),
        size("matches").alias("n_matches"),
        "matches",
    )


@dataclass(frozen=True)
class Notice:
    """A license notice as a set of shingles. A match must contain at least ``needed`` of them."""

    license: str
    shingles: frozenset[int]
    needed: int


@dataclass(frozen=True)
class _Match:
    notice: Notice
    found: int
    places: tuple[int, ...]

    @property
    def containment(self) -> float:
        return self.found / len(self.notice.shingles)

    def rank(self) -> tuple:
        return (
            len(self.notice.shingles) - 2 * self.found,
            -self.containment,
            self.notice.license,
            self.places,
        )


class LicenseScanner:
    """Match texts against a catalogue of license notices, using one LSH index per stride."""

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]],
        min_containment: float,
        miss_probability: float,
    ) -> None:
        by_stride = defaultdict(list)
        for name, notice_texts in notices.items():
            words, hashes, bounds = _shingle_texts(pa.array(notice_texts, pa.string()))
            if (np.diff(words.bounds) < SHINGLE_WORDS).any():
                raise ValueError(
                    f"A notice of {name} has fewer than {SHINGLE_WORDS} words."
                )
            for start, stop in pairwise(bounds):
                distinct = frozenset(hashes[start:stop].tolist())
                notice = Notice(
                    name,
                    distinct,
                    max(1, math.ceil(min_containment * len(distinct) - 1e-9)),
                )
                by_stride[
                    1 << math.ceil(math.log2(WINDOW_SCALE * (stop - start)))
                ].append(notice)
        self.indexes = [
            WindowIndex(stride, group, miss_probability)
            for stride, group in sorted(by_stride.items())
        ]
        self.known = np.array(
            [shingle for index in self.indexes for shingle in index.known], np.uint64
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of license matches for each text."""
        words, hashes, bounds = _shingle_texts(texts)
        hits = np.flatnonzero(pd.Index(hashes).isin(self.known))
        verified = defaultdict(set)
        for index in self.indexes:
            for row, start, stop, notice in index.retrieve(hashes, bounds, hits):
                if match := _verify_match(
                    notice, hashes[start:stop].tolist(), start - bounds[row]
                ):
                    verified[row].add(match)
        results = [[] for _ in range(len(texts))]
        for row, matches in verified.items():
            is_char_start = (
                np.frombuffer(encode_utf8(texts[row : row + 1])[0], np.uint8) & 0xC0
                != 0x80
            )
            char_offsets = arrays.lengths_to_bounds(is_char_start)
            for match in _suppress_overlapping_matches(matches):
                span = words.byte_span(
                    row, match.places[0], match.places[-1] + SHINGLE_WORDS - 1
                )
                results[row].append(
                    (match.notice.license, match.containment, *char_offsets[span])
                )
        return pa.array(results, pa.list_(_MATCH_TYPE))


class WindowIndex:
    """A MinHash LSH index of the notices that fit within one ``stride`` of shingles."""

    def __init__(
        self, stride: int, notices: list[Notice], miss_probability: float
    ) -> None:
        self.stride, self.notices = stride, notices
        self.least_similarity = min(
            n.needed / (2 * stride + len(n.shingles) - n.needed) for n in notices
        )
        self.bands = math.ceil(
            math.log(miss_probability) / math.log1p(-(self.least_similarity**BAND_ROWS))
        )
        self.known = np.array(
            [shingle for notice in notices for shingle in notice.shingles], np.uint64
        )
        bounds = arrays.lengths_to_bounds([len(notice.shingles) for notice in notices])
        self.keys = arrays.KeyIndex(
            minhash_bands(self.known, bounds, self.bands, BAND_ROWS)
        )

    def retrieve(
        self, hashes: np.ndarray, bounds: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(row, start, stop, notice)`` for each shingle window that shares a band key with a notice.

        ``hits`` holds the positions of shingles that occur in any notice. Windows with too few hits can never pass
        verification, so they are skipped before hashing.
        """
        hits = hits[np.isin(hashes[hits], self.known)]
        row_starts = bounds[bounds.searchsorted(hits, "right") - 1]
        aligned = hits - (hits - row_starts) % self.stride
        starts, n_hits = np.unique(
            np.concatenate([aligned, aligned[aligned > row_starts] - self.stride]),
            return_counts=True,
        )
        starts = starts[n_hits >= min(notice.needed for notice in self.notices)]
        for offset in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = starts[offset : offset + WINDOWS_PER_BATCH]
            rows = bounds.searchsorted(batch, "right") - 1
            lengths = np.minimum(2 * self.stride, bounds[rows + 1] - batch)
            keys = minhash_bands(
                hashes[arrays.concat_ranges(batch, lengths)],
                arrays.lengths_to_bounds(lengths),
                self.bands,
                BAND_ROWS,
            )
            for window, notice in np.argwhere(self.keys.meets(keys)):
                yield rows[window], batch[window], batch[window] + lengths[
                    window
                ], self.notices[notice]


def _shingle_texts(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    words = split_words(texts, LETTERS_AND_DIGITS, drop_symbols=True)
    return words, *shingles(words, SHINGLE_WORDS)


def _verify_match(notice: Notice, window: list[int], offset: int) -> _Match | None:
    """Return a match if the window starting at ``offset`` contains enough of the notice's shingles, else ``None``.

    The match records the first position of each matched shingle.
    """
    positions = {
        shingle: offset + i
        for i, shingle in reversed(list(enumerate(window)))
        if shingle in notice.shingles
    }
    return (
        _Match(notice, len(positions), tuple(sorted(positions.values())))
        if len(positions) >= notice.needed
        else None
    )


def _suppress_overlapping_matches(matches: set[_Match]) -> Iterator[_Match]:
    """Yield matches in rank order, skipping any with at least half of its shingles covered by higher-ranked matches."""
    covered = set()
    for match in sorted(matches, key=_Match.rank):
        if 2 * len(covered.intersection(match.places)) < match.found:
            covered.update(range(match.places[0], match.places[-1] + 1))
            yield match
