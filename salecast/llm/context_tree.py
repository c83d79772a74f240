"""Byte-level context-tree weighting (CTW), computed from an arbitrarily large table of n-gram counts.

Each byte is predicted bit by bit. Every bit prefix has a tree of contexts (the preceding bytes), and each node holds
a Krichevsky-Trofimov (KT) estimate of the next bit. A node's weighted probability is the mean of its KT probability
and the product of its children's weighted probabilities. KT is order-independent, so counts determine the model.

An n-gram is packed into one integer: the predicted byte in the high bits, then its context from newest to oldest.
The trees are processed in tiers of two levels. A tier's subtrees are independent and have at most 256 ** 3 n-grams,
so they are distributed across tasks. Weighted log probabilities (the evidence) are aggregated bottom-up through the
tiers, and the mixture is then propagated top-down.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from salecast.llm.arrays import run_bounds, to_list_array, to_matrix

MAX_DEPTH = 6
LEVELS_PER_TIER = 2
BITS_PER_BYTE = 8
LOG_GAMMA_TABLE_SIZE = 1024

_EVIDENCE_SCHEMA = "key long, n long, evidence array<double>"
_MIXTURE_SCHEMA = "root long, mixed array<double>, unspent array<double>"


def byte_ngrams(texts: list[bytes], depth: int, pad_byte: bytes) -> np.ndarray:
    """Return the packed n-gram for every byte in ``texts``, left-padding each text's context with ``pad_byte``."""
    padding = pad_byte * 7
    windows = [
        np.ndarray(len(text), "<u8", padding + text, strides=1) for text in texts
    ]
    return (np.concatenate(windows) >> BITS_PER_BYTE * (7 - depth)).view(np.int64)


def ngram_log_probabilities(counts: DataFrame, depth: int, n_groups: int) -> DataFrame:
    """Return ``(key, value)`` rows with the log10 probability of each n-gram's byte given its context.

    ``counts`` has one ``(key, n)`` row per n-gram. To score an n-gram unseen in training, include it with ``n`` = 0.
    """
    return _propagate_mixture(counts, _Tier(depth, has_leaves=True), n_groups)


def _propagate_mixture(ngrams: DataFrame, tier: _Tier, n_groups: int) -> DataFrame:
    subtrees = ngrams.withColumn(
        "part", tier.part(col("key"), tier.length, n_groups)
    ).groupBy("part")
    if not tier.root_depth:
        return subtrees.applyInArrow(lambda table: tier.mix(table, None), tier.schema)
    roots = subtrees.applyInArrow(lambda table: tier.report(table), _EVIDENCE_SCHEMA)
    parent_mixture = _propagate_mixture(
        roots, _Tier(tier.root_depth, has_leaves=False), n_groups
    )
    parent_mixture = parent_mixture.withColumn(
        "root_part", tier.part(col("root"), tier.root_depth, n_groups)
    ).groupBy("root_part")
    return subtrees.cogroup(parent_mixture).applyInArrow(
        lambda table, mixture: tier.mix(table, mixture), tier.schema
    )


@dataclass(frozen=True)
class _Tier:
    """The tree levels from ``root_depth`` to ``length`` context bytes. The last is included only if ``has_leaves``."""

    length: int
    has_leaves: bool

    @property
    def root_depth(self) -> int:
        return max(0, self.length - LEVELS_PER_TIER)

    @property
    def schema(self) -> str:
        return "key long, value double" if self.has_leaves else _MIXTURE_SCHEMA

    def part(self, ngram: Column, context_length: int, n_groups: int) -> Column:
        """Return the hash partition of the subtree containing an n-gram with ``context_length`` bytes of context."""
        context = shiftright(
            ngram, BITS_PER_BYTE * (context_length - self.root_depth)
        ) % (1 << BITS_PER_BYTE * self.root_depth)
        return pmod(xxhash64(context), lit(n_groups))

    def report(self, table: pa.Table) -> pa.Table:
        """Aggregate counts and weighted log probabilities at the subtree roots, as input for the parent tier."""
        ngrams, counts, evidence, _ = self._climb(table)
        return pa.table(
            {"key": ngrams, "n": counts, "evidence": to_list_array(evidence.T)}
        )

    def mix(self, table: pa.Table, parent_mixture: pa.Table | None) -> pa.Table:
        """Propagate each bit's mixture from the subtree roots down to the input rows.

        The ``unspent`` column holds the weight remaining for deeper levels.
        """
        ngrams, _, _, levels = self._climb(table)
        mixture = np.zeros((BITS_PER_BYTE, len(ngrams)))
        remaining_weight = np.ones((BITS_PER_BYTE, len(ngrams)))
        if parent_mixture is not None:
            parent_mixture = parent_mixture.take(
                pc.index_in(ngrams, parent_mixture["root"])
            )
            mixture = to_matrix(parent_mixture["mixed"]).T
            remaining_weight = to_matrix(parent_mixture["unspent"]).T
        for parents, estimates, weights in reversed(levels):
            mixture = (mixture + remaining_weight * weights * estimates)[:, parents]
            remaining_weight = (remaining_weight * (1 - weights))[:, parents]
        if self.has_leaves:
            return pa.table(
                {"key": table["key"], "value": np.log10(mixture).sum(axis=0)}
            )
        return pa.table(
            {
                "root": table["key"],
                "mixed": to_list_array(mixture.T),
                "unspent": to_list_array(remaining_weight.T),
            }
        )

    def _climb(
        self, table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        ngrams = table["key"].to_numpy()
        counts = table["n"].to_numpy()
        levels = []
        evidence = None if self.has_leaves else to_matrix(table["evidence"]).T
        for depth in range(
            self.length - (not self.has_leaves), self.root_depth - 1, -1
        ):
            shift = BITS_PER_BYTE * depth
            ngrams = ngrams if depth == self.length else ngrams >> BITS_PER_BYTE
            paths, parents = np.unique(
                ngrams % (1 << shift) << BITS_PER_BYTE | ngrams >> shift,
                return_inverse=True,
            )
            ngrams = paths % 256 << shift | paths >> BITS_PER_BYTE
            counts = np.bincount(parents, counts).astype(np.int64)
            child_evidence = (
                None
                if evidence is None
                else np.array(
                    [np.bincount(parents, bit_evidence) for bit_evidence in evidence]
                )
            )
            estimates, weights, evidence = _compute_node_weights(
                paths, counts, child_evidence
            )
            levels.append((parents, estimates, weights))
        return ngrams, counts, evidence, levels


def _compute_node_weights(
    paths: np.ndarray, counts: np.ndarray, child_evidence: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the KT estimate of the path's bit, the stopping weight and the weighted log probability for each of
    the eight nodes on every path. ``paths`` must be sorted, and each encodes a context followed by a byte.

    The log probability is assigned only to the first path through a node, so a sum over paths counts each node once.
    """
    estimates, weights, evidence = np.zeros((3, BITS_PER_BYTE, len(paths)))
    node_bounds = run_bounds(paths >> BITS_PER_BYTE)
    for bit in range(BITS_PER_BYTE):
        branch_bounds = run_bounds(paths >> (BITS_PER_BYTE - 1 - bit))
        starts = node_bounds[:-1]
        sizes = np.diff(node_bounds)
        node_counts = np.add.reduceat(counts, starts)
        branch_counts = np.add.reduceat(counts, branch_bounds[:-1]).repeat(
            np.diff(branch_bounds)
        )
        estimates[bit] = (branch_counts + 0.5) / (node_counts + 1).repeat(sizes)
        kt_log_prob = weighted_log_prob = _kt_log_probability(
            branch_counts[starts], node_counts - branch_counts[starts]
        )
        if child_evidence is not None:
            weighted_log_prob = np.logaddexp(
                kt_log_prob, np.add.reduceat(child_evidence[bit], starts)
            ) - math.log(2)
        weights[bit] = (
            1
            if child_evidence is None
            else np.minimum(np.exp(kt_log_prob - weighted_log_prob) / 2, 1).repeat(
                sizes
            )
        )
        evidence[bit, starts], node_bounds = weighted_log_prob, branch_bounds
    return estimates, weights, evidence


def _kt_log_probability(n_zeros: np.ndarray, n_ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of any bit sequence with the given counts."""
    doubled_args = np.stack(
        [2 * n_zeros + 1, 2 * n_ones + 1, 2 * (n_zeros + n_ones) + 2]
    )
    lookup = np.array(
        [
            math.lgamma(x / 2)
            for x in range(1, min(doubled_args.max(), LOG_GAMMA_TABLE_SIZE) + 1)
        ]
    )
    log_gammas = lookup.take(doubled_args - 1, mode="clip")
    out_of_range = doubled_args > LOG_GAMMA_TABLE_SIZE
    log_gammas[out_of_range] = [
        math.lgamma(x / 2) for x in doubled_args[out_of_range].tolist()
    ]
    return log_gammas[0] + log_gammas[1] - log_gammas[2] - 2 * lookup[0]
