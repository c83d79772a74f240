"""Executor-side steps of MinHash near-deduplication: sketch texts, probe each tile's LSH tables and verify pairs."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from salecast.llm import arrays
from salecast.llm.words import minhash_bands, shingle_sets

TILE_KEYS = ["half_key", "probe_block", "target_block"]
PARITY_BITS_PER_SHINGLE = 3
PROBES_PER_BATCH = 32


@dataclass(frozen=True)
class TensoredBands:
    """Near-duplicate matching criteria and the LSH tables used to find candidate pairs.

    Each text gets ``half_keys`` keys of ``rows`` MinHash values, and each pair of half keys is its key in one table.
    The defaults give 780 tables with 8-value keys from 160 MinHash values, where standard banding needs 6,240.
    """

    shingle_words: int = 5
    min_percent: int = 75
    half_keys: int = 40
    rows: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the LSH false negative probability at this similarity: 5e-6 at 0.75 and 2e-8 at 0.8 by default."""
        p_match = similarity**self.rows
        return (1 - p_match) ** self.half_keys + self.half_keys * p_match * (
            1 - p_match
        ) ** (self.half_keys - 1)

    def linked(
        self, total_size: np.ndarray | int, diff_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets meet the Jaccard threshold, given their summed sizes and symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.min_percent * (
            total_size + diff_size
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with the size, 128-bit digest, half keys and parity bitmap of its shingle set."""
        for batch in arrays.slice_batches(batches):
            shingles, bounds = shingle_sets(batch["text"], self.shingle_words)
            sketch = {
                "n_shingles": np.diff(bounds),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(bounds)
                ],
                "half_keys": arrays.to_list_array(
                    minhash_bands(shingles, bounds, self.half_keys, self.rows).view(
                        np.int64
                    )
                ),
                "parity": _parity_bitmaps(shingles, bounds),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "text"}
                | sketch
            )

    def nearest_partners(
        self, batches: Iterator[pa.RecordBatch], limit: int
    ) -> Iterator[pa.RecordBatch]:
        """For each probe in each tile, yield the ``limit`` nearest candidates that pass the parity bitmap filter."""
        for tile in arrays.rebatch_by_group(batches, TILE_KEYS):
            pairs, bitmaps = [], None
            for probe, targets in self._candidates(tile):
                if bitmaps is None:
                    bitmaps = [
                        (8 * len(raw), int.from_bytes(raw, "little"))
                        for raw in tile["parity"].to_pylist()
                    ]
                    nodes, sizes = (
                        tile["node"].to_numpy(),
                        tile["n_shingles"].to_numpy(),
                    )
                distances = np.array(
                    [
                        _symmetric_difference_lower_bound(
                            *bitmaps[probe], *bitmaps[row]
                        )
                        for row in targets.tolist()
                    ]
                )
                may_match = self.linked(sizes[probe] + sizes[targets], distances)
                nearest = heapq.nsmallest(
                    limit,
                    zip(
                        distances[may_match].tolist(),
                        nodes[targets[may_match]].tolist(),
                    ),
                )
                pairs += [
                    (nodes[probe], partner, distance) for distance, partner in nearest
                ]
            if pairs:
                yield pa.record_batch(
                    list(np.array(pairs).T), ["node", "partner", "distance"]
                )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep pairs whose ``text`` and ``partner_text`` meet the Jaccard threshold on their full shingle sets."""
        for batch in arrays.slice_batches(
            arrays.slice_batches(batches), "partner_text"
        ):
            texts = pa.concat_arrays(
                [batch["text"], batch["partner_text"]]
            ).dictionary_encode()
            shingles, bounds = shingle_sets(texts.dictionary, self.shingle_words)
            sets = np.split(shingles, bounds[1:-1])
            is_match = [
                self.linked(
                    len(sets[left]) + len(sets[right]),
                    len(np.setxor1d(sets[left], sets[right], True)),
                )
                for left, right in texts.indices.to_numpy().reshape(2, -1).T
            ]
            yield batch.select(["node", "partner"]).filter(pa.array(is_match))

    def _candidates(self, tile: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the targets from other clusters that it collides with in the tile's LSH tables.

        All rows share the half key at position ``place``, so the tile covers the tables that pair it with each later
        half key. Pairs that also share an earlier half key are handled by that key's tile, so none is emitted twice.
        """
        position = tile["place"][0].as_py()
        half_keys = arrays.to_matrix(tile["half_keys"]).view(np.uint64)
        nodes, components, sizes = (
            tile[name].to_numpy() for name in ("node", "component", "n_shingles")
        )
        is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
        all_probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(~is_probe)
        is_target_only = components[targets] == tile["main_class"][0].as_py()
        table_keys = (
            arrays.mix(half_keys[:, position, None]) ^ half_keys[:, position + 1 :]
        )
        table_index = arrays.KeyIndex(table_keys[targets])
        earlier_key_index = arrays.KeyIndex(half_keys[targets, :position])
        for start in range(0, len(all_probes), PROBES_PER_BATCH):
            probes = all_probes[start : start + PROBES_PER_BATCH]
            is_candidate = table_index.meets(
                table_keys[probes]
            ) & ~earlier_key_index.meets(half_keys[probes, :position])
            is_candidate &= (components[probes, None] != components[targets]) & (
                is_target_only | (nodes[probes, None] > nodes[targets])
            )
            is_candidate &= self.linked(
                sizes[probes, None] + sizes[targets],
                abs(sizes[probes, None] - sizes[targets]),
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                yield probes[row], targets[is_candidate[row]]


def _parity_bitmaps(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a bitmap for each set, with a power-of-two width, in which each shingle flips one bit."""
    sizes = np.diff(bounds)
    widths = 1 << np.ceil(
        np.log2(np.maximum(PARITY_BITS_PER_SHINGLE * sizes, 64))
    ).astype(np.int64)
    bit_offsets = arrays.lengths_to_bounds(widths)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    flip_counts = np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8)
    return arrays.to_binary_array(
        np.packbits(flip_counts & 1, bitorder="little"), bit_offsets // 8
    )


def _symmetric_difference_lower_bound(
    width: int, bits: int, other_width: int, other_bits: int
) -> int:
    """Return a lower bound on the symmetric difference size: shared shingles cancel, others flip one bit each."""
    if width < other_width:
        width, other_width = other_width, width
    diff_bits = bits ^ other_bits
    while width > other_width:
        width //= 2
        diff_bits = (diff_bits >> width) ^ (diff_bits & ((1 << width) - 1))
    return diff_bits.bit_count()
