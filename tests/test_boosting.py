"""Test gradient-boosted tree fitting against an exhaustive split search."""

import numpy as np
import pytest

from salecast import BoostSettings
from salecast.learning.boosting import fit_trees

NO_SUBSAMPLING = {"row_share": 1.0, "feature_share": 1.0}


def _route_to_children(node, column):
    return np.where(
        np.isnan(column),
        node["missing"],
        np.where(column < node["cut"], node["below"], node["above"]),
    )


def _rows_by_node(nodes, matrix):
    node_rows = {0: np.arange(len(matrix))}
    for node_idx, node in enumerate(nodes):
        if "leaf" not in node:
            child_ids = _route_to_children(
                node, matrix[node_rows[node_idx], node["slot"]]
            )
            node_rows |= {
                child: node_rows[node_idx][child_ids == child]
                for child in (node["below"], node["above"])
            }
    return node_rows


def _margins(trees, matrix):
    margins = np.zeros(len(matrix))
    for nodes in trees:
        for node_idx, rows in _rows_by_node(nodes, matrix).items():
            margins[rows] += nodes[node_idx].get("leaf", 0)
    return margins


def _best_gain(matrix, gradients, hessians):
    def score_node(mask):
        return max(abs(gradients[mask].sum()) - 0.1, 0) ** 2 / (
            hessians[mask].sum() + 1
        )

    split_masks = [
        (column <= value) | (np.isnan(column) & missing_left)
        for column in matrix.T
        for value in np.unique(column)
        for missing_left in (False, True)
    ]
    valid_masks = [
        mask
        for mask in split_masks
        if min(hessians[mask].sum(), hessians[~mask].sum()) >= 1
    ]
    return max(
        (
            score_node(mask) + score_node(~mask) - score_node(mask | ~mask)
            for mask in valid_masks
        ),
        default=0,
    )


@pytest.mark.parametrize("seed", range(4))
def test_every_node_matches_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-4, 5, (120, 4)).astype(float)
    labels = (matrix[:, 0] + matrix[:, 1] + rng.normal(0, seed, 120) > 0).astype(int)
    matrix[rng.random(matrix.shape) < 0.1 * seed] = np.nan
    trees = fit_trees(
        matrix,
        labels,
        BoostSettings(n_trees=6, max_depth=30, learning_rate=0.3, **NO_SUBSAMPLING),
    )
    for tree_idx in range(1, 6):
        probability = 1 / (1 + np.exp(-_margins(trees[:tree_idx], matrix)))
        gradients = probability - labels
        hessians = probability * (1 - probability)
        for node_idx, rows in _rows_by_node(trees[tree_idx], matrix).items():
            node = trees[tree_idx][node_idx]
            best_gain = _best_gain(matrix[rows], gradients[rows], hessians[rows])
            assert node.get("gain", 0) == pytest.approx(max(best_gain, 0), abs=1e-6)
            if "leaf" in node:
                gradient_sum = gradients[rows].sum()
                step = (
                    np.sign(gradient_sum)
                    * max(abs(gradient_sum) - 0.1, 0)
                    / (hessians[rows].sum() + 1)
                )
                assert node["leaf"] == pytest.approx(-0.3 * step)


def test_distinguishes_missing_values_from_zero():
    matrix = np.tile([[np.nan], [0.0], [-1.0], [1.0]], (30, 1))
    labels = np.isnan(matrix[:, 0]).astype(int)
    assert (
        (_margins(fit_trees(matrix, labels, BoostSettings()), matrix) > 0) == labels
    ).all()


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_that_class(label):
    matrix = np.array([[1.0, np.nan], [2.0, np.nan]])
    trees = fit_trees(matrix, np.full(2, label), BoostSettings())
    assert len(trees) == 200
    assert ((_margins(trees, matrix) > 0) == label).all()


def test_learns_xor_deterministically_within_max_depth():
    matrix = np.random.default_rng(0).normal(size=(1_500, 6))
    labels = ((matrix[:, 0] > 0.3) ^ (matrix[:, 1] > -0.5)).astype(int)
    settings = BoostSettings(n_trees=40, max_depth=2, learning_rate=0.3)
    trees = fit_trees(matrix[:1_000], labels[:1_000], settings)
    assert ((_margins(trees, matrix[1_000:]) > 0) == labels[1_000:]).mean() > 0.97
    assert max(map(len, trees)) == 7
    assert trees == fit_trees(matrix[:1_000], labels[:1_000], settings)
