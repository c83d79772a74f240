"""Tree-structured conditional random field (CRF) with exact sum-product inference and gradient-based training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from salecast.llm.arrays import run_bounds


@dataclass(frozen=True)
class Forest:
    """Trees stored as arrays with one row per node: parent index (-1 for roots), depth, parent edge kind, features."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return the non-root node indices grouped by depth, in top-down order."""
        order = self.depths.argsort(kind="stable")
        return np.split(order, run_bounds(self.depths[order])[1:-1])[1:]


@dataclass(frozen=True)
class TreeCrf:
    """CRF with log potentials ``node_weights[feature, state]`` and ``edge_weights[kind, parent_state, child_state]``.

    ``vocabulary`` is the sorted array of features that have weights. Out-of-vocabulary features are ignored.
    """

    vocabulary: np.ndarray
    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal state probabilities, conditioned on its entire tree."""
        indices = self.vocabulary.searchsorted(forest.features).clip(
            max=len(self.vocabulary) - 1
        )
        in_vocab = self.vocabulary[indices] == forest.features
        return sum_product(
            forest,
            np.einsum("nfs,nf->ns", self.node_weights[indices], in_vocab),
            self.edge_weights,
        )[0]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Forest, np.ndarray]],
        n_states: int,
        n_edge_kinds: int,
        steps: int = 480,
        learning_rate: float = 0.5,
        l2_penalty: float = 0.02,
        dropout: float = 0.25,
    ) -> TreeCrf:
        """Maximise the likelihood of the labelled forests with AdaGrad, one forest per step.

        Feature dropout is applied at each step so that predictions do not depend on any single feature.
        """
        vocabulary = np.unique(
            np.concatenate([forest.features for forest, _ in examples])
        )
        examples = [
            (replace(forest, features=vocabulary.searchsorted(forest.features)), y)
            for forest, y in examples
        ]
        weights = np.zeros((len(vocabulary), n_states)), np.zeros(
            (n_edge_kinds, n_states, n_states)
        )
        sq_grad_sums = [np.full_like(param, 1.0) for param in weights]
        rng = np.random.default_rng(0)
        for step in range(steps):
            forest, states = examples[step % len(examples)]
            mask = (rng.random(forest.features.shape) >= dropout) / (1 - dropout)
            for param, sq_grad_sum, grad in zip(
                weights, sq_grad_sums, _nll_gradients(forest, states, mask, *weights)
            ):
                grad += l2_penalty * param
                sq_grad_sum += grad**2
                param -= learning_rate * grad / np.sqrt(sq_grad_sum)
        return cls(vocabulary, *weights)


def sum_product(
    forest: Forest, scores: np.ndarray, edge_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute node marginals and joint parent-child marginals. The joint marginals are zero for roots.

    In the upward pass, each node sends its parent a message with its subtree's likelihood under each parent state.
    The downward pass propagates the parent's marginals through the child's conditional distribution.
    """
    levels, beliefs = forest.levels(), scores.copy()
    joint = np.zeros((len(scores), *edge_weights.shape[1:]))
    for nodes in reversed(levels):
        joint[nodes], message = _normalize_log_probs(
            edge_weights[forest.edge_kinds[nodes]] + beliefs[nodes, None, :]
        )
        np.add.at(
            beliefs, forest.parents[nodes], message - message.max(axis=1, keepdims=True)
        )
    marginals = _normalize_log_probs(beliefs)[0]
    for nodes in levels:
        joint[nodes] *= marginals[forest.parents[nodes], :, None]
        marginals[nodes] = joint[nodes].sum(axis=1)
    return marginals, joint


def _normalize_log_probs(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp along the last axis."""
    max_logit = logits.max(axis=-1, keepdims=True)
    exp_logits = np.exp(logits - max_logit)
    total = exp_logits.sum(axis=-1, keepdims=True)
    return exp_logits / total, (max_logit + np.log(total))[..., 0]


def _nll_gradients(
    forest: Forest,
    states: np.ndarray,
    mask: np.ndarray,
    node_weights: np.ndarray,
    edge_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients as expected minus observed counts."""
    residuals, joint = sum_product(
        forest,
        np.einsum("nfs,nf->ns", node_weights[forest.features], mask),
        edge_weights,
    )
    children = np.flatnonzero(forest.parents >= 0)
    residuals[np.arange(len(states)), states] -= 1
    joint[children, states[forest.parents[children]], states[children]] -= 1
    indices = forest.features.ravel()
    node_grads = [
        np.bincount(indices, (mask * resid[:, None]).ravel(), len(node_weights))
        for resid in residuals.T
    ]
    edge_grads = np.zeros_like(edge_weights)
    np.add.at(edge_grads, forest.edge_kinds, joint)
    return np.column_stack(node_grads), edge_grads
