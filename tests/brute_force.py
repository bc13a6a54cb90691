"""Brute-force reference implementations of the library's calculations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd

from upliftspark.models.ensemble import Leaf


def find_knee(values: Sequence[float]) -> int | None:
    """Find the knee of the cumulative sum of descending values by exact, exhaustive search."""
    curve = list(accumulate(map(Fraction, sorted(values, reverse=True))))
    if len(curve) < 2 or min(curve) == max(curve):
        return None
    y_min = min(curve)
    y_max = max(curve)
    step = Fraction(1, len(curve) - 1)
    diffs = [(y - y_min) / (y_max - y_min) - i * step for i, y in enumerate(curve)]
    max_diff, rank = max((diff, rank) for rank, diff in enumerate(diffs, start=1))
    return rank if max_diff - diffs[-1] > step else None


def auc(members: pd.DataFrame) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (churner, non-churner) pairs."""
    positive_scores = members.churn_prob[members.churn == 1].to_numpy()
    negative_scores = members.churn_prob[members.churn == 0].to_numpy()
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def log_odds(trees: Mapping[int, Sequence[Leaf]], members: pd.DataFrame) -> np.ndarray:
    """For each member, sum the values of all leaves whose split conditions are satisfied."""
    total = np.zeros(len(members))
    for leaves in trees.values():
        for leaf in leaves:
            leaf_mask = np.ones(len(members), dtype=bool)
            for feature, threshold, is_below in leaf.path:
                leaf_mask &= (members[feature].to_numpy() < threshold) == is_below
            total += leaf.value * leaf_mask
    return total


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def fit_isotonic(members: pd.DataFrame) -> pd.Series:
    """Return the isotonic regression fit for each distinct score, using the max-min formula."""
    by_score = members.groupby("churn_prob").churn.agg(["sum", "count"])
    churn_counts = by_score["sum"].tolist()
    counts = by_score["count"].tolist()

    def churn_rate(first: int, last: int) -> float:
        return sum(churn_counts[first : last + 1]) / sum(counts[first : last + 1])

    fitted = [
        max(
            min(churn_rate(first, last) for last in range(i, len(counts)))
            for first in range(i + 1)
        )
        for i in range(len(counts))
    ]
    return pd.Series(fitted, index=by_score.index)


def fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the fitted probabilities, using Newton's method with an unpenalised intercept."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        fitted = probability(design @ weights)
        gradient = design.T @ (fitted - labels) / len(labels) + ridge @ weights
        hessian = (design.T * fitted * (1 - fitted)) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return probability(design @ weights)
