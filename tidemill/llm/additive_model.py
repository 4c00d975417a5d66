"""A generalised additive model with pairwise interactions (Lou et al., KDD 2013), for binary (0/1) labels.

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features, so every prediction
can be attributed to its features. The tables are learned by cyclic gradient boosting: each in turn receives
a small update from a shallow tree restricted to that table's features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Maximum bins per feature, for main effects (1) and pairwise interactions (2).
_BINS_BY_ARITY = {1: 256, 2: 32}
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1

# L2 penalty added to a leaf's Hessian sum, to shrink updates for leaves with few rows.
_LEAF_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of log-odds with one axis for each of ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def contribution(self, rows: np.ndarray) -> np.ndarray:
        return self.table.take(self.cells(rows))


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, max_interactions: int, rounds: int
    ) -> AdditiveModel:
        """Fit the main effects, then the ``max_interactions`` feature pairs that best explain the residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)
        main_effects = _init_terms(rows, 1)
        _boost(main_effects, rows, labels, log_odds, rounds)

        def compute_gain(term: Term) -> float:
            gradients, hessians = _gradient_histograms(
                term, term.cells(rows), labels, log_odds
            )
            return float(
                (gradients * _fit_tree(gradients, hessians, _TREE_DEPTH)).sum()
            )

        interactions = sorted(_init_terms(rows, 2), key=compute_gain, reverse=True)[
            :max_interactions
        ]
        _boost(interactions, rows, labels, log_odds, rounds // 2)
        return cls(intercept, (*main_effects, *interactions))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return sigmoid(
            sum(
                (term.contribution(rows) for term in self.terms),
                np.full(len(rows), self.intercept),
            )
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _init_terms(rows: np.ndarray, arity: int) -> list[Term]:
    edges = []
    for column in rows.T:
        quantiles = np.unique(
            np.quantile(
                column, np.linspace(0, 1, _BINS_BY_ARITY[arity]), method="nearest"
            )
        )
        edges.append((quantiles[:-1] + quantiles[1:]) / 2)
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(rows.shape[1]), arity)
    ]


def _boost(
    terms: Sequence[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(rows)) for term in terms]
    for _ in range(rounds):
        for term, cells in term_cells:
            update = _LEARNING_RATE * _fit_tree(
                *_gradient_histograms(term, cells, labels, log_odds), _TREE_DEPTH
            )
            term.table[...] += update
            log_odds += update.take(cells)


def _gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood for each cell of a term's table."""
    probabilities = sigmoid(log_odds)
    derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree with Newton-step leaf values and return its prediction for each cell."""
    total_grad = gradients.sum()
    total_hess = hessians.sum()
    best_score = total_grad**2 / (total_hess + _LEAF_REGULARIZATION)
    best_split = None
    for axis in range(gradients.ndim if depth else 0):
        other_axes = tuple(
            other_axis for other_axis in range(gradients.ndim) if other_axis != axis
        )
        left_grad = gradients.sum(other_axes).cumsum()[:-1]
        left_hess = hessians.sum(other_axes).cumsum()[:-1]
        scores = left_grad**2 / (left_hess + _LEAF_REGULARIZATION) + (
            total_grad - left_grad
        ) ** 2 / (total_hess - left_hess + _LEAF_REGULARIZATION)
        if scores.size and scores.max() > best_score:
            best_score = scores.max()
            best_split = ([scores.argmax() + 1], axis)
    if best_split is None:
        return np.full(
            gradients.shape, total_grad / (total_hess + _LEAF_REGULARIZATION)
        )
    children = zip(
        np.split(gradients, *best_split), np.split(hessians, *best_split), strict=True
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], axis=best_split[1]
    )
