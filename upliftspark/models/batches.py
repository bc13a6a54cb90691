"""Vectorised scoring for large models: tasks evaluate each split on a whole batch of members.

Traversing hundreds of trees row by row is dominated by CPU branch mispredictions. Instead, each
split is evaluated once per batch, however many trees use it, and each member's leaf is selected
by branchless arithmetic on the resulting masks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each cached split mask uses one byte per row in the batch.
MAX_CACHED_SPLITS = 2_000

# A leaf value, or a (feature, threshold, left, right) split. Values below the threshold go left,
# and all others go right.
Branch = float | tuple[str, float, "Branch", "Branch"]


def sum_tree_groups(
    groups: Sequence[Sequence[Branch]], inputs: Sequence[str]
) -> Column:
    """Return an array column of leaf value sums per group. Null and NaN go to the right child."""

    def compute_group_sums(*columns: pa.Array) -> pa.Array:
        feature_values = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in zip(inputs, columns, strict=True)
        }

        @lru_cache(MAX_CACHED_SPLITS)
        def evaluate_split(feature: str, threshold: float) -> np.ndarray:
            return (feature_values[feature] < threshold).view(np.uint8)

        totals = np.empty((len(columns[0]), len(groups)))
        for group_index, trees in enumerate(groups):
            totals[:, group_index] = _sum_trees(trees, evaluate_split)
        offsets = np.arange(0, totals.size + 1, len(groups), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, totals.ravel())

    return arrow_udf(compute_group_sums, "array<double>")(
        *(expr(f"DOUBLE({name})") for name in inputs)
    )


def _sum_trees(trees: Sequence[Branch], evaluate_split: Callable) -> np.ndarray:
    """Sum tree outputs pairwise, to exactly match the SQL version's floating-point rounding."""
    if len(trees) == 1:
        leaves = []
        leaf_indices = _find_leaf_indices(trees[0], evaluate_split, leaves)
        return np.array(leaves).take(leaf_indices)
    middle = len(trees) // 2
    return _sum_trees(trees[:middle], evaluate_split) + _sum_trees(
        trees[middle:], evaluate_split
    )


def _find_leaf_indices(
    node: Branch, evaluate_split: Callable, leaves: list[float]
) -> np.ndarray:
    """Append the leaf values under ``node`` to ``leaves`` and return each row's leaf index."""
    if not isinstance(node, tuple):
        leaves.append(node)
        return np.min_scalar_type(len(leaves)).type(len(leaves) - 1)
    feature, threshold, left, right = node
    right_indices = _find_leaf_indices(right, evaluate_split, leaves)
    left_indices = _find_leaf_indices(left, evaluate_split, leaves)
    return right_indices + evaluate_split(feature, threshold) * (
        left_indices - right_indices
    )
