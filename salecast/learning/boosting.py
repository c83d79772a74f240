"""Gradient boosting for a single classifier, run inside a Spark task on that classifier's training data.

Trees are grown on histograms with second-order gains and a learned direction for missing values, as described by
Friedman, Hastie and Tibshirani (2000) and by Chen and Guestrin (2016).
"""

from __future__ import annotations

from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from salecast.learning.settings import BoostSettings

MIN_GAIN = 1e-6
TINY = 1e-6


class BinnedMatrix:
    """A matrix encoded as bin indices. Each feature has a contiguous range of bins, the last for missing values."""

    def __init__(self, matrix: np.ndarray, max_bins: int):
        upper_bounds = [_bin_upper_bounds(column, max_bins) for column in matrix.T]
        self.sizes = np.array([len(upper) for upper in upper_bounds])
        self.edges = np.append(0, self.sizes.cumsum())
        local_codes = [
            upper[:-1].searchsorted(column, "right")
            for upper, column in zip(upper_bounds, matrix.T, strict=True)
        ]
        self.codes = self.edges[:-1] + np.column_stack(local_codes)
        self.upper = np.concatenate(upper_bounds)
        self.feature = np.arange(len(upper_bounds)).repeat(self.sizes)


def _bin_upper_bounds(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin upper bounds at midpoints between values, so rounding error cannot move a value across a split."""
    sorted_values = np.sort(column[~np.isnan(column)].astype(np.float32)).astype(
        np.float64
    )
    unique_values = np.unique(sorted_values)
    thresholds = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) > max_bins:
        quantiles = sorted_values[
            np.arange(1, max_bins) * len(sorted_values) // max_bins
        ]
        thresholds = thresholds[np.isin(unique_values[1:], quantiles)]
    return np.append(thresholds, [np.finfo(np.float64).max, np.nan])


def fit_trees(
    matrix: np.ndarray, labels: np.ndarray, settings: BoostSettings
) -> list[list[dict]]:
    """Fit one classifier on a days-by-features matrix (NaN marks missing values) and return each tree's nodes.

    The base margin is the log-odds of the mean label. It is added to the first tree's leaves, so that a
    score is simply the sum of the leaves reached.
    """
    rng = np.random.default_rng(settings.seed)
    bins, (n_rows, n_features) = BinnedMatrix(matrix, settings.max_bins), matrix.shape
    prior = np.clip(labels.mean(), TINY, 1 - TINY)
    base_margin = float(np.log(prior / (1 - prior)))
    margins, trees = np.full(n_rows, base_margin), []
    for _ in range(settings.n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        row_mask = rng.random(n_rows) < settings.row_share
        # Pack the gradient into the real part and the Hessian into the imaginary part, so one pass sums both.
        grad_hess = (
            probabilities - labels + 1j * probabilities * (1 - probabilities)
        ) * row_mask
        feature_mask = rng.permutation(n_features) < max(
            1, int(n_features * settings.feature_share)
        )
        trees.append(
            _grow_tree(
                bins,
                grad_hess,
                feature_mask.repeat(bins.sizes) & ~np.isnan(bins.upper),
                margins,
                settings,
            )
        )
    for node in trees[0]:
        if "leaf" in node:
            node["leaf"] += base_margin
    return trees


def _grow_tree(
    bins: BinnedMatrix,
    grad_hess: np.ndarray,
    bin_mask: np.ndarray,
    margins: np.ndarray,
    settings: BoostSettings,
) -> list[dict]:
    """Grow one tree breadth-first and add its leaf values to ``margins`` in place."""
    nodes, queue = [], [(np.arange(len(margins)), 0)]
    for rows, depth in queue:
        node_grad_hess = grad_hess[rows]
        node_sum = complex(node_grad_hess.sum())
        can_split = depth < settings.max_depth and node_sum.imag >= max(
            2 * settings.min_child_weight, TINY
        )
        split = (
            _find_best_split(bins, rows, node_grad_hess, bin_mask, settings)
            if can_split
            else None
        )
        if split is None:
            newton_step = (
                np.sign(node_sum.real)
                * max(abs(node_sum.real) - settings.l1, 0)
                / max(node_sum.imag + settings.l2, TINY)
            )
            nodes.append({"leaf": float(-settings.learning_rate * newton_step)})
            margins[rows] += nodes[-1]["leaf"]
            continue
        gain, split_bin, default_left = split
        feature_index = int(bins.feature[split_bin])
        codes = bins.codes[rows, feature_index]
        left_mask = np.where(
            codes == bins.edges[feature_index + 1] - 1, default_left, codes <= split_bin
        )
        left, right = len(queue), len(queue) + 1
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
        split_fields = {
            "slot": feature_index,
            "cut": float(bins.upper[split_bin]),
            "gain": gain,
        }
        nodes.append(
            {
                **split_fields,
                "below": left,
                "above": right,
                "missing": left if default_left else right,
            }
        )
    return nodes


def _find_best_split(
    bins: BinnedMatrix,
    rows: np.ndarray,
    grad_hess: np.ndarray,
    bin_mask: np.ndarray,
    settings: BoostSettings,
) -> tuple[float, int, bool] | None:
    """Return the best split as (gain, last left bin, missing values go left); None if no gain exceeds ``MIN_GAIN``."""
    row_mask = grad_hess.imag > 0
    rows = rows[row_mask]
    grad_hess = grad_hess[row_mask]
    node_sum = grad_hess.sum()
    parent_score = _leaf_score(node_sum.real, node_sum.imag, settings)
    if (
        _split_score_upper_bound(grad_hess, node_sum.imag, settings) - parent_score
        <= MIN_GAIN
    ):
        return None

    histogram = np.zeros(len(bin_mask), complex)
    np.add.at(histogram, bins.codes[rows].ravel(), grad_hess.repeat(len(bins.sizes)))
    (candidates,) = (bin_mask & (histogram.imag > 0)).nonzero()
    if not len(candidates):
        return None
    # Compute a single prefix sum across all features, then subtract its value at the start of each feature.
    feature_offsets = candidates.searchsorted(bins.edges)
    candidate_counts = feature_offsets[1:] - feature_offsets[:-1]
    prefix_sums = np.append(0, histogram[candidates]).cumsum()
    left_sums = prefix_sums[1:] - prefix_sums[feature_offsets[:-1]].repeat(
        candidate_counts
    )
    missing_sums = histogram[bins.edges[1:] - 1]
    (with_missing,) = (missing_sums.imag > 0).repeat(candidate_counts).nonzero()
    left_sums = np.append(
        left_sums,
        left_sums[with_missing] + missing_sums[bins.feature[candidates[with_missing]]],
    )

    left_hess = left_sums.imag.copy()
    right_hess = node_sum.imag - left_sums.imag
    scores = _leaf_score(left_sums.real.copy(), left_hess, settings) + _leaf_score(
        node_sum.real - left_sums.real, right_hess, settings
    )
    scores *= np.minimum(left_hess, right_hess) >= settings.min_child_weight
    best_index = scores.argmax()
    gain = float(scores[best_index] - parent_score)
    default_left = best_index >= len(candidates)
    return (
        (
            gain,
            candidates[
                (
                    with_missing[best_index - len(candidates)]
                    if default_left
                    else best_index
                )
            ],
            default_left,
        )
        if gain > MIN_GAIN
        else None
    )


def _leaf_score(
    grad_sum: np.ndarray, hess_sum: np.ndarray, settings: BoostSettings
) -> np.ndarray:
    """Return twice the regularized loss reduction of the optimal leaf for the given gradient and Hessian sums."""
    return (grad_sum - grad_sum.clip(-settings.l1, settings.l1)) ** 2 / (
        hess_sum + max(settings.l2, TINY)
    )


def _split_score_upper_bound(
    grad_hess: np.ndarray, hess_sum: float, settings: BoostSettings
) -> float:
    """Bound any split's score by the score of per-row optimal steps minus the minimum L2 penalty of two leaves.

    Used to skip the split search in nodes where all rows have nearly the same Newton step.
    """
    newton_steps = grad_hess.real / grad_hess.imag
    min_step = max(newton_steps.min(), -newton_steps.max(), 0)
    child_weights = np.array(
        [settings.min_child_weight, hess_sum - settings.min_child_weight]
    )
    return (
        grad_hess.real @ newton_steps
        - settings.l2
        * min_step**2
        * (child_weights / (child_weights + max(settings.l2, TINY))).sum()
    )
