"""Hyperparameters for training boosted trees."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BoostSettings:
    """Logistic-loss boosting settings. Rows and features are sampled per tree; ``l1`` and ``l2`` regularize leaves."""

    n_trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.01
    row_share: float = 0.9
    feature_share: float = 0.9
    l1: float = 0.1
    l2: float = 1.0
    seed: int = 242
    min_child_weight: float = 1.0
    max_bins: int = 256


DEFAULT_SETTINGS = BoostSettings()
