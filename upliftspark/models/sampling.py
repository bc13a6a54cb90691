"""Random sampling for gradient boosting: bin thresholds, rows per tree and features per split.

Uses the same random number generators and draws as ``GBTClassifier``, so a given seed produces the
same model with either implementation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import TrainingSettings
from upliftspark.functions.sql import literal

# Approximate sample size for computing bin edges, as in MLlib. Training then uses all rows.
THRESHOLD_ROWS = 10_000
BINS = 32


def bin_thresholds(
    examples: DataFrame, rows: int, weight: float, seed: int
) -> list[np.ndarray]:
    """Return the candidate split thresholds for each feature.

    ``rows`` and ``weight`` are the row count and total weight of ``examples``.
    """
    spark = examples.sparkSession
    fraction = min(THRESHOLD_ROWS / rows, 1.0)
    # Use the JVM RDD: DataFrames and Python RDDs sample different rows for the same seed.
    java_sample = examples._jdf.javaRDD().sample(
        False, fraction, _create_rng(spark, seed).nextInt()
    )
    java_sample = spark._jsparkSession.createDataFrame(
        java_sample, examples._jdf.schema()
    )
    sample = DataFrame(java_sample, spark).toArrow()
    values = np.stack(sample["_inputs"].to_numpy())
    weights = sample["weight"].to_numpy()
    return [
        _compute_bin_thresholds(column, weights, fraction * weight)
        for column in values.T
    ]


def row_sample_mask_sql(trees: range, settings: TrainingSettings) -> str:
    """Return SQL for a bitmask with one bit per tree, set if the row is sampled for that tree."""
    fraction = literal(float(settings.row_sample))
    return " + ".join(
        f"IF(rand({settings.seed + tree + 1}L) < {fraction}, {1 << bit}, 0)"
        for bit, tree in enumerate(trees)
    )


def sample_feature_subsets(
    spark: SparkSession, inputs: int, drawn: int, seed: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of ``drawn`` out of ``inputs`` features for each node of a tree."""
    seed_rng = spark._jvm.java.util.Random(seed)
    rng = _create_rng(spark, seed)
    while True:
        rng.setSeed(seed_rng.nextLong())
        reservoir = list(range(drawn))
        for feature in range(drawn, inputs):
            index = int(rng.nextDouble() * (feature + 1))
            if index < drawn:
                reservoir[index] = feature
        yield reservoir


def _create_rng(spark: SparkSession, seed: int):
    return getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)


def _compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return the midpoints that split the values into bins of approximately equal weight.

    The weight of zero is inferred as ``expected_weight`` minus the weight of the non-zero values.
    A sample whose total weight exceeds ``expected_weight`` can produce more than ``BINS`` bins.
    """
    is_nonzero = values != 0
    distinct, inverse_indices = np.unique(values[is_nonzero], return_inverse=True)
    value_weights = np.bincount(inverse_indices, weights[is_nonzero]).astype(float)
    zero_weight = expected_weight - value_weights.sum()
    if zero_weight > sys.float_info.epsilon * len(inverse_indices) * 100:
        index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, index, 0)
        value_weights = np.insert(value_weights, index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints

    target = stride = expected_weight / BINS
    cum_weights = np.cumsum(value_weights)
    thresholds = []
    for midpoint, before, after in zip(
        midpoints, cum_weights[:-1], cum_weights[1:], strict=True
    ):
        if abs(before - target) < abs(after - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)
