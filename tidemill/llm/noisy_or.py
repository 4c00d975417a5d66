"""A sparse noisy-OR model with a penalty on score differences between paired examples.

Each feature present in an example can independently trigger label 1, as can an always-on *leak* term.
Their log-scale weights sum to the example's *evidence*. Unlike in logistic regression, a feature that
never occurs with label 0 is sufficient on its own to predict label 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_L1_PENALTY = 0.1
_L2_PENALTY = 0.5
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 500


def probability(evidence: np.ndarray) -> np.ndarray:
    return -np.expm1(-evidence)


def fit_noisy_or(
    examples: pa.ChunkedArray,
    labels: np.ndarray,
    left_examples: pa.ChunkedArray,
    right_examples: pa.ChunkedArray,
    feature_count: int,
    pair_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model and return its weights and leak. Every example, paired or not, is a list of feature indices.

    The objective is the log loss, plus an elastic net penalty, plus ``pair_penalty`` times half the squared
    evidence difference of each pair. It is convex and is minimised by coordinate descent with Newton steps.
    With no features, the leak predicts the Laplace-smoothed positive rate.
    """
    min_leak = 1 / (len(labels) + 2)
    leak = float(-np.log1p(-(labels.sum() + 1) * min_leak))
    if not feature_count:
        return np.zeros(0), leak

    postings = zip(
        *(
            _build_inverted_index(lists, feature_count)
            for lists in (examples, left_examples, right_examples)
        ),
        strict=True,
    )
    leak_postings = (np.arange(len(labels)), np.arange(0), np.arange(0))
    columns = [
        (
            rows[labels[rows] == 1],
            np.sum(labels[rows] == 0),
            np.setdiff1d(left, right),
            np.setdiff1d(right, left),
        )
        for rows, left, right in (*postings, leak_postings)
    ]
    weights, lower_bounds = (
        np.append(np.zeros(feature_count), leak_value)
        for leak_value in (leak, min_leak)
    )
    evidence = np.full(len(labels), leak)
    pair_diffs = np.zeros(len(left_examples))

    def update_weight(feature: int) -> float:
        positive_rows, negative_count, left_only, right_only = columns[feature]
        odds_against = np.exp(-evidence[positive_rows]) / probability(
            evidence[positive_rows]
        )
        gradient = (
            negative_count
            - odds_against.sum()
            + _L1_PENALTY
            + _L2_PENALTY * weights[feature]
        )
        hessian = odds_against @ (1 + odds_against) + _L2_PENALTY
        if left_only.size or right_only.size:
            gradient += pair_penalty * (
                pair_diffs[left_only].sum() - pair_diffs[right_only].sum()
            )
            hessian += pair_penalty * (left_only.size + right_only.size)
        # Clip negative steps: the loss steepens towards zero, so a full Newton step would overshoot.
        step = max(
            -gradient / hessian,
            lower_bounds[feature] - weights[feature],
            -evidence[positive_rows].min(initial=1) / 2,
        )
        if step:
            weights[feature] += step
            evidence[positive_rows] += step
            pair_diffs[left_only] += step
            pair_diffs[right_only] -= step
        return abs(step)

    converged = True
    for _ in range(_MAX_ITERATIONS):
        # Most weights stay at zero, so revisit them only after the active set has converged.
        is_full_pass = converged
        active_set = range(len(weights)) if converged else np.flatnonzero(weights)
        converged = max(map(update_weight, active_set)) < _TOLERANCE
        if converged and is_full_pass:
            break
    return weights[:-1], float(weights[-1])


def _build_inverted_index(
    feature_lists: pa.ChunkedArray, feature_count: int
) -> list[np.ndarray]:
    """Map each feature to the indices of the lists that contain it."""
    feature_lists = feature_lists.combine_chunks()
    features = feature_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    end_offsets = np.cumsum(np.bincount(features, minlength=feature_count))
    return np.split(rows[np.argsort(features, kind="stable")], end_offsets)[:-1]
