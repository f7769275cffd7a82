"""Gradient-boosted trees on binary features (Friedman 2001) that compile to a SQL expression.

Examples with identical features are aggregated into one row with positive and total counts, which
keeps the training set small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_L2_REGULARISATION = 1.0


class FeaturePatterns(NamedTuple):
    """Distinct feature bitmasks with the positive and total example counts for each."""

    masks: np.ndarray
    positives: np.ndarray
    totals: np.ndarray

    def where(self, condition: np.ndarray) -> FeaturePatterns:
        return FeaturePatterns(*(field[condition] for field in self))


@dataclass(frozen=True)
class TreeNode:
    """A leaf with a ``value``, or a split on whether a ``bit`` is set."""

    value: float = 0.0
    bit: int | None = None
    no: TreeNode | None = None
    yes: TreeNode | None = None

    def predict(self, masks: np.ndarray) -> np.ndarray:
        if self.bit is None:
            return np.full(len(masks), self.value)
        return np.where(
            masks >> self.bit & 1, self.yes.predict(masks), self.no.predict(masks)
        )

    def sql(self, column: str) -> str:
        if self.bit is None:
            return f"{self.value!r}D"
        is_set = f"getbit({column}, {self.bit}) = 1"
        return f"IF({is_set}, {self.yes.sql(column)}, {self.no.sql(column)})"


def fit_boosted_trees(
    patterns: FeaturePatterns, n_trees: int, max_depth: int, learning_rate: float
) -> list[TreeNode]:
    """Fit trees sequentially, each taking a Newton step on the current ensemble's logistic loss."""
    features = patterns.masks[:, None] >> np.arange(63) & 1
    trees: list[TreeNode] = []
    margin = np.zeros(len(patterns.masks))
    for _ in range(n_trees):
        trees.append(
            _grow_tree(
                features, *_loss_derivatives(patterns, margin), max_depth, learning_rate
            )
        )
        margin += trees[-1].predict(patterns.masks)
    return trees


def predict_margins(trees: Sequence[TreeNode], masks: np.ndarray) -> np.ndarray:
    return sum(tree.predict(masks) for tree in trees)


def fit_platt_scaling(
    margin: np.ndarray, patterns: FeaturePatterns
) -> tuple[float, float]:
    """Fit the slope and offset that map held-out margins to log-odds (Platt 1999).

    L2 regularisation shrinks the slope towards 1 and the offset towards 0.
    """
    design = np.stack([margin, np.ones(len(margin))], axis=1)
    prior = np.array([1.0, 0.0])
    coefs = prior.copy()
    for _ in range(100):
        neg_grad, hess = _loss_derivatives(patterns, design @ coefs)
        hessian_matrix = design.T * hess @ design + _L2_REGULARISATION * np.eye(2)
        step = np.linalg.solve(
            hessian_matrix, design.T @ neg_grad - _L2_REGULARISATION * (coefs - prior)
        )
        coefs += step / max(1, 4 * np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def find_precision_threshold(
    probabilities: np.ndarray, patterns: FeaturePatterns, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``min_precision``."""
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5]) + 1e-9]:
        selected = patterns.where(probabilities >= threshold)
        if selected.positives.sum() >= min_precision * selected.totals.sum():
            break
    return float(threshold)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _loss_derivatives(
    patterns: FeaturePatterns, margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prob = sigmoid(margin)
    return patterns.positives - patterns.totals * prob, patterns.totals * prob * (
        1 - prob
    )


def _grow_tree(
    features: np.ndarray,
    neg_grad: np.ndarray,
    hess: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> TreeNode:
    def leaf_score(grad_sum, hess_sum):
        return grad_sum**2 / (hess_sum + _L2_REGULARISATION)

    parent = (neg_grad.sum(), hess.sum())
    yes = (neg_grad @ features, hess @ features)
    gains = (
        leaf_score(*yes)
        + leaf_score(parent[0] - yes[0], parent[1] - yes[1])
        - leaf_score(*parent)
    )
    if not max_depth or gains.max() < 1e-3:
        return TreeNode(
            float(learning_rate * parent[0] / (parent[1] + _L2_REGULARISATION))
        )
    bit = int(gains.argmax())
    branch_rows = (features[:, bit] == bit_value for bit_value in (0, 1))
    no, yes = (
        _grow_tree(
            features[rows], neg_grad[rows], hess[rows], max_depth - 1, learning_rate
        )
        for rows in branch_rows
    )
    return TreeNode(bit=bit, no=no, yes=yes)
