"""Bin packing for one shard's lengths: best-fit decreasing, improved by bin-completion branch and bound.

Sets of lengths and subset sums are stored as integer bitsets, where bit ``n`` is set if ``n`` is in the set.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bins = list[list[int]]


def pack_lengths(lengths: Sequence[int], capacity: int, max_fillings: int) -> Bins:
    """Pack lengths between 1 and ``capacity`` into as few bins as possible.

    Starting from the best-fit solution, the search first repacks the partially filled bins, then all bins.
    The result is optimal unless a search reaches its limit of ``max_fillings`` candidate bins.
    """
    bins = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    for repack_threshold in (capacity, capacity + 1):
        if len(bins) > lower_bound:
            bins_to_repack = [items for items in bins if sum(items) < repack_threshold]
            bins = [items for items in bins if sum(items) >= repack_threshold]
            bins += _BinCompletionSearch(bins_to_repack, capacity, max_fillings).run()
    return bins


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each length, in descending order, to the fullest bin it fits in."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_bitset = 0
    for length in sorted(lengths, reverse=True):
        if residual_bitset >> length:
            residual = length + _lowest_set_bit(residual_bitset >> length)
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bitset ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_bitset |= 1 << (residual - length)
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    Space left by an item larger than half the capacity counts as waste unless smaller items can fill it.
    """
    sizes = np.array(lengths, np.int64)
    residuals = capacity - sizes[2 * sizes > capacity]
    small = sizes[2 * sizes <= capacity]
    waste = np.cumsum(
        np.bincount(residuals, residuals, capacity)
        - np.bincount(small, small, capacity)
    )
    return -(-int(sizes.sum() + waste.max()) // capacity)


class _BinCompletionSearch:
    """Depth-first search that completes one bin per level, starting each bin with the longest remaining item."""

    def __init__(self, incumbent: Bins, capacity: int, max_fillings: int) -> None:
        lengths = [length for items in incumbent for length in items]
        self.best = incumbent
        self.capacity = capacity
        self.fillings_left = max_fillings
        self.total = sum(lengths)
        self.fewest = bin_count_lower_bound(lengths, capacity)
        self.stock = Counter(lengths)
        self.in_stock = sum(1 << length for length in self.stock)

    def run(self) -> Bins:
        """Return the best packing found, or the incumbent if none uses fewer bins."""
        stack, path = [self._completions(0)], []
        while stack and len(self.best) > self.fewest and self.fillings_left > 0:
            del path[len(stack) - 1 :]
            completion, waste = next(stack[-1], (None, 0))
            if completion is None:
                stack.pop()
            elif self.in_stock:
                path.append(completion)
                stack.append(self._completions(waste))
            else:
                self.best = [*path, completion]
        return self.best

    def _completions(self, waste: int) -> Iterator[tuple[list[int], int]]:
        """Yield undominated bins containing the longest remaining item, fullest first, with the cumulative waste.

        Stops once the waste is too large to improve on the best packing. A yielded bin's items remain
        unavailable until the generator is resumed.
        """
        longest = self.in_stock.bit_length() - 1
        residual = self.capacity - longest
        self._restock(longest, -1)
        lengths, sums = self._subset_sums(residual)
        totals = sums[-1]
        while totals and self._can_improve(
            waste + (slack := residual - totals.bit_length() + 1)
        ):
            totals ^= 1 << (residual - slack)
            for subset in self._subsets(residual - slack, longest, lengths, sums):
                self.fillings_left -= 1
                if self.fillings_left <= 0:
                    return
                if self._can_improve(waste + slack) and not self._dominated(
                    subset, slack
                ):
                    yield [longest, *subset], waste + slack
        self._restock(longest, 1)

    def _can_improve(self, waste: int) -> bool:
        return self.total + waste <= (len(self.best) - 1) * self.capacity

    def _subset_sums(self, max_sum: int) -> tuple[list[int], list[int]]:
        """Return the available lengths in ascending order and the subset sums up to ``max_sum`` for each prefix.

        The first prefix is empty. Stops early once longer lengths cannot add a new sum.
        """
        lengths, sums, mask = [], [1], (2 << max_sum) - 1
        remaining = self.in_stock & mask
        while (
            remaining
            and sums[-1] >> (length := _lowest_set_bit(remaining)) != mask >> length
        ):
            remaining ^= 1 << length
            reachable = sums[-1]
            for _ in range(min(self.stock[length], max_sum // length)):
                reachable |= reachable << length
            lengths.append(length)
            sums.append(reachable & mask)
        return lengths, sums

    def _subsets(
        self, total: int, max_length: int, lengths: list[int], sums: list[int]
    ) -> Iterator[list[int]]:
        """Yield each subset of lengths up to ``max_length`` that sums to ``total``, reserving it while in use."""
        if not total:
            yield []
        candidates = self.in_stock & ((2 << min(total, max_length)) - 1)
        while (
            candidates
            and sums[bisect_left(lengths, candidates.bit_length())] >> total & 1
        ):
            length = candidates.bit_length() - 1
            candidates ^= 1 << length
            shorter_sums = sums[bisect_left(lengths, length)]
            for copies in range(min(self.stock[length], total // length), 0, -1):
                if shorter_sums >> (rest := total - copies * length) & 1:
                    self._restock(length, -copies)
                    yield from (
                        [length] * copies + tail
                        for tail in self._subsets(rest, length - 1, lengths, sums)
                    )
                    self._restock(length, copies)

    def _dominated(self, subset: list[int], slack: int) -> bool:
        """Return whether one remaining item can replace part of ``subset`` without increasing the bin's slack."""
        subset_sums, multi_item_sums = 1, 0
        for length in subset:
            multi_item_sums |= (subset_sums - 1) << length
            subset_sums |= subset_sums << length
        larger_sizes = subset_sums << 1 if slack else 0
        covered = 1
        while covered < slack:
            larger_sizes |= larger_sizes << min(covered, slack - covered)
            covered *= 2
        return bool((multi_item_sums | larger_sizes) & self.in_stock)

    def _restock(self, length: int, delta: int) -> None:
        previous_count = self.stock[length]
        self.stock[length] = previous_count + delta
        if not previous_count or not previous_count + delta:
            self.in_stock ^= 1 << length


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
