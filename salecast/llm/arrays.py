"""NumPy and Arrow helpers for the code that runs inside tasks.

Ragged data is one flat array and its ``bounds``: row ``i`` owns ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
ROW_BYTES = 256


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that owns each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row in 64 bits; 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of neighbours that are equal in all columns."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """One Arrow list per row of a matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more Arrow lists of equal length as the rows of a matrix. Null elements become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of each row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into runs of about ``slice_bytes``, so that working memory follows the longest text, not the batch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    return (
        slice(*ends)
        for ends in pairwise(
            run_bounds(lengths_to_bounds(sizes)[:-1] // slice_bytes).tolist()
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches cut by :func:`text_slices`."""
    return (batch[rows] for batch in batches for rows in text_slices(batch[column]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """One batch per group from rows sorted by integer ``keys``; cheaper than a grouped map if groups are tiny."""
    held, held_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(run_bounds(*columns).tolist()):
            key = [column[start] for column in columns]
            if held and key != held_key:
                yield pa.concat_batches(held)
                held = []
            held.append(batch[start:stop])
            held_key = key
    if held:
        yield pa.concat_batches(held)


class KeyIndex:
    """The rows of a matrix of keys, found by key."""

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys, axis=None)
        self.n_rows = len(keys)
        self.keys = keys.ravel()[order]
        self.rows = order // max(1, keys.shape[1])

    def meets(self, keys: np.ndarray) -> np.ndarray:
        """Whether each row of ``keys`` shares one with each indexed row."""
        first = self.keys.searchsorted(keys)
        counts = self.keys.searchsorted(keys, "right") - first
        met = np.zeros((len(keys), self.n_rows), bool)
        found = self.rows[concat_ranges(first.ravel(), counts.ravel())]
        met[np.repeat(np.arange(len(keys)), counts.sum(axis=1)), found] = True
        return met
