"""Histogram-based gradient boosting that reproduces ``GBTClassifier`` on large datasets.

At each level of each tree, MLlib processes every row as an object and updates an aggregate for
every feature. Here tasks build histograms from cached, bit-packed column blocks, and only for the
smaller child of each split, since its sibling is derived by subtraction from the parent. Tasks
return only these fixed-size histograms.

When two splits have exactly the same gain, MLlib's choice depends on floating-point rounding, while
this module takes the first. If they route an unsampled row differently, later trees differ too.

See Ke et al., "LightGBM: A Highly Efficient Gradient Boosting Decision Tree", NeurIPS 2017.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from upliftspark.config import TrainingSettings
from upliftspark.functions.sql import aggregate, array, project
from upliftspark.models import sampling
from upliftspark.models.histograms import (
    BitField,
    SplitRule,
    Tree,
    blocks_of,
    assign_bit_fields,
    pack,
    sum_by_bin,
    with_margins,
)
from upliftspark.runtime import new_scratch_path, create_small_dataframe
from upliftspark.sources import files

# Every tree level launches new tasks, so they are sized to run in one wave if these bounds allow.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000

# Margins are re-cached for each span of this many trees, whose row sample masks fill one word.
TREES_PER_SPAN = 16

# Relative tolerance for floating-point differences caused by summation order.
ROUNDING = 1e-9

NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,"
    " numCategories: int>>"
)


@dataclass
class Node:
    """Label counts and weighted residual sums of a node's sample. A leaf has no ``feature``."""

    zeros: float
    ones: float
    total: float
    squares: float
    weight: float
    feature: int | None = None
    last_left_bin: int = -1
    threshold: float = math.nan
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.total / self.weight if self.weight else 0.0

    @property
    def variance(self) -> float:
        return self.squares / self.weight - self.mean**2 if self.weight else 0.0

    @property
    def is_pure(self) -> bool:
        return (
            not (self.zeros and self.ones) and self.variance <= ROUNDING * self.mean**2
        )


@dataclass(frozen=True)
class _TreeBuilder:
    """Grows a tree level by level from histograms."""

    thresholds: Sequence[np.ndarray]
    fields: Sequence[BitField]
    positive_weight: float
    min_child_weight: float
    max_depth: int

    def grow(
        self, get_histograms: Callable, feature_subsets: Iterator[list[int]]
    ) -> dict[int, Node]:
        """Return the nodes by ID. ``get_histograms`` takes the current split rules and node IDs."""
        level = {1: self._by_input(get_histograms([], [1]))[0]}
        tree = {1: self._node(level[1][:, 0].sum(axis=1))}
        for depth in range(1, self.max_depth + 1):
            for node_id, sums in level.items():
                if node_id == 1 or not tree[node_id].is_pure:
                    self._split(tree, node_id, sums, next(feature_subsets))
            pairs = [
                (2 * node_id, 2 * node_id + 1)
                for node_id in level
                if 2 * node_id in tree
            ]
            if not pairs or depth == self.max_depth:
                break
            smaller_ids = [
                min(pair, key=lambda n: tree[n].zeros + tree[n].ones) for pair in pairs
            ]
            sums = self._by_input(get_histograms(self._rules(tree), smaller_ids))
            hists = dict(zip(smaller_ids, sums, strict=True))
            hists |= {
                node_id ^ 1: level[node_id // 2] - hist
                for node_id, hist in hists.items()
            }
            # Nodes sample their feature subsets in reverse order of creation.
            level = {
                node_id: hists[node_id]
                for pair in pairs[::-1]
                for node_id in pair[::-1]
            }
        return tree

    def for_tasks(self, tree: dict[int, Node], weight: float) -> Tree:
        values = np.zeros(max(tree) + 1)
        values[list(tree)] = [weight * node.mean for node in tree.values()]
        return self._rules(tree), values

    def _split(
        self, tree: dict[int, Node], number: int, sums: np.ndarray, inputs: list[int]
    ) -> None:
        """Apply the split that reduces variance most, if any. Ties go to the first sampled input."""
        left = sums[:, inputs, :-1].cumsum(axis=2)
        right = sums[:, inputs, :0:-1].cumsum(axis=2)[:, :, ::-1]
        left_weight = self._weight(left)
        right_weight = self._weight(right)
        min_weight = np.minimum(left_weight, right_weight)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left[2] / left_weight - right[2] / right_weight
            gains = (
                left_weight
                * right_weight
                * (mean_diff / (left_weight + right_weight)) ** 2
            )
        gains = np.where(
            (min_weight > 0) & (min_weight >= self.min_child_weight), gains, 0
        )
        if gains.max() <= 0:
            return
        i, bin_idx = np.argwhere(gains >= gains.max() * (1 - ROUNDING))[0].tolist()
        node = tree[number]
        node.feature, node.last_left_bin, node.gain = (
            inputs[i],
            bin_idx,
            float(gains[i, bin_idx]),
        )
        node.threshold = float(self.thresholds[node.feature][bin_idx])
        tree[2 * number] = self._node(left[:, i, bin_idx])
        tree[2 * number + 1] = self._node(right[:, i, bin_idx])

    def _rules(self, tree: dict[int, Node]) -> list[SplitRule]:
        rules = []
        for node_id, node in tree.items():
            if node.feature is not None:
                word, shift, width = self.fields[node.feature]
                rules.append(
                    (
                        node_id,
                        word,
                        (2**width - 1) << shift,
                        node.last_left_bin << shift,
                    )
                )
        return rules

    def _by_input(self, sums: np.ndarray) -> np.ndarray:
        """Add a feature axis to the histograms, zero-padding all features to the same bin count."""
        bin_counts = np.array([2**width for _, _, width in self.fields])
        valid_bins = np.arange(bin_counts.max(initial=2)) < bin_counts[:, None]
        padded = np.zeros((*sums.shape[:2], *valid_bins.shape))
        padded[:, :, valid_bins] = sums
        return padded

    def _weight(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] + self.positive_weight * sums[1]

    def _node(self, sums: np.ndarray) -> Node:
        return Node(*sums.tolist(), float(self._weight(sums)))


def fit_binned_trees(
    train_df: DataFrame,
    positive_weight: float,
    min_child_fraction: float,
    settings: TrainingSettings,
    at_once: int = 1,
) -> list[tuple[dict[int, Node], float]]:
    """Fit (tree, weight) pairs on materialized ``_inputs``, ``churn`` and ``weight`` columns.

    Sampling depends on the partitioning of ``train_df``. The number of histogram tasks affects only
    rounding, so ``at_once`` concurrent fits can divide the cluster's cores among them. If an
    executor is lost, its blocks are rebuilt from the checkpoint and the completed trees.
    """
    spark = train_df.sparkSession
    sc = train_df.sparkSession.sparkContext
    num_rows, weight = aggregate(
        train_df, size="count(*)", weight="sum(weight)"
    ).first()
    thresholds = sampling.bin_thresholds(train_df, num_rows, weight, settings.seed)
    fields = assign_bit_fields(thresholds)
    subset_size = math.ceil(settings.feature_sample * len(thresholds))
    builder = _TreeBuilder(
        thresholds,
        fields,
        positive_weight,
        min_child_fraction * weight,
        settings.max_depth,
    )
    tree_ids = range(settings.trees)
    spans = [
        tree_ids[start : start + TREES_PER_SPAN] for start in tree_ids[::TREES_PER_SPAN]
    ]
    target_tasks = min(num_rows / MIN_ROWS_PER_TASK, sc.defaultParallelism / at_once)
    num_tasks = math.ceil(max(target_tasks, num_rows / MAX_ROWS_PER_TASK))
    sample_masks = [sampling.row_sample_mask_sql(span, settings) for span in spans]
    blocks = _build_binned_blocks(train_df, thresholds, fields, sample_masks, num_tasks)
    trees, encoded_trees = [], []

    def fit_span(span_idx: int, span: range) -> None:
        prior_trees = sc.broadcast(tuple(encoded_trees))
        scored_blocks = blocks.map(
            lambda block: with_margins(block, prior_trees.value, span_idx)
        )
        scored_blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for tree_id in span:
                task = partial(
                    sum_by_bin, fields=fields, positive_weight=positive_weight
                )
                task = partial(
                    task, recent=encoded_trees[span.start :], is_first=tree_id == 0
                )
                subsets = sampling.sample_feature_subsets(
                    spark, len(fields), subset_size, settings.seed + tree_id
                )
                with _prefetch_feature_samples(
                    subsets, 2**settings.max_depth - 1
                ) as prefetched:
                    tree = builder.grow(
                        partial(_sum_over, scored_blocks, task), prefetched
                    )
                trees.append((tree, float(settings.learning_rate) if tree_id else 1.0))
                encoded_trees.append(builder.for_tasks(*trees[-1]))
        finally:
            scored_blocks.unpersist()
            prior_trees.destroy()

    # Checkpoint to truncate the lineage, which every level's tasks would otherwise deserialize.
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    try:
        for span_idx, span in enumerate(spans):
            fit_span(span_idx, span)
    finally:
        blocks.unpersist()
    return trees


def save_for_mllib(
    spark: SparkSession,
    trees: Sequence[tuple[dict[int, Node], float]],
    learner: GBTClassifier,
    inputs: int,
) -> str:
    """Save the weighted ``trees`` as an MLlib model of ``learner`` and return the new folder."""
    folder = new_scratch_path(spark, "trees")

    def build_metadata(class_name: str, uid: str, params: dict, **extra: int) -> str:
        header = {
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        param_maps = {"paramMap": params, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}"} | header | param_maps | extra
        )

    params = {param.name: value for param, value in learner.extractParamMap().items()}
    sizes = {"numFeatures": inputs, "numTrees": len(trees)}
    metadata = build_metadata(
        "classification.GBTClassificationModel", learner.uid, params, **sizes
    )
    files.create_text_atomically(spark, f"{folder}/metadata/part-00000", metadata)
    build_tree_metadata = partial(
        build_metadata, "regression.DecisionTreeRegressionModel"
    )
    tree_records = (
        (
            i,
            build_tree_metadata(f"{learner.uid}_{i}", {"maxDepth": params["maxDepth"]}),
            weight,
        )
        for i, (_, weight) in enumerate(trees)
    )
    node_records = (
        (i, node)
        for i, (tree, _) in enumerate(trees)
        for node in _iter_node_records(tree)
    )
    tables = {
        "treesMetadata": create_small_dataframe(
            spark, tree_records, "_1 int, _2 string, _3 double"
        ),
        "data": create_small_dataframe(spark, node_records, NODE_SCHEMA),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}")
    return folder


def _build_binned_blocks(
    train_df: DataFrame,
    thresholds: Sequence[np.ndarray],
    fields: Sequence[BitField],
    draws: Sequence[str],
    num_partitions: int,
) -> RDD:
    """Evaluate the sample masks in ``draws`` and bit-pack the rows, then repartition into blocks."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(batches):
            values, sample_masks = (
                batch[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
                for name in ("_inputs", "draws")
            )
            rows = np.column_stack(
                [pack(values, thresholds, fields), batch["label"], sample_masks]
            )
            columns = [
                batch["part"][:1],
                [batch_idx],
                [rows.astype(np.uint16).tobytes()],
            ]
            yield pa.record_batch(columns, names=["part", "batch", "packed"])

    columns = {
        "label": "INT(churn)",
        "draws": array(draws),
        "part": "spark_partition_id()",
    }
    packed_df = project(train_df, "_inputs", **columns).mapInArrow(
        pack_batches, "part int, batch bigint, packed binary"
    )
    partitioned_df = packed_df.repartitionById(
        num_partitions, expr("INT(part + batch)")
    )
    sorted_rdd = partitioned_df.sortWithinPartitions("part", "batch").rdd.map(
        itemgetter("packed")
    )
    return sorted_rdd.mapPartitions(
        partial(blocks_of, words=max(fields)[0] + 1, spans=len(draws))
    )


@contextmanager
def _prefetch_feature_samples(
    draws: Iterator[list[int]], most: int
) -> Iterator[Iterator[list[int]]]:
    """Prefetch up to ``most`` feature subsets in order, overlapping JVM calls with Spark tasks."""
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(next, draws) for _ in range(most)]
        yield (future.result() for future in futures)
        pool.shutdown(cancel_futures=True)


def _sum_over(
    blocks: RDD, task: Callable, rules: list[SplitRule], nodes: list[int]
) -> np.ndarray:
    return blocks.mapPartitions(partial(task, rules=rules, nodes=nodes)).reduce(np.add)


def _iter_node_records(tree: dict[int, Node]) -> Iterator[dict]:
    """Yield the nodes in MLlib's persistence format, numbered from 0 in pre-order."""
    mllib_ids = {
        node_id: mllib_id for mllib_id, node_id in enumerate(sorted(tree, key=bin))
    }
    for node_id, mllib_id in mllib_ids.items():
        node = tree[node_id]
        is_leaf = tree[node_id].feature is None
        yield {
            "id": mllib_id,
            "prediction": node.mean,
            "impurity": node.variance,
            "impurityStats": [node.weight, node.total, node.squares],
            "rawCount": int(node.zeros + node.ones),
            "gain": node.gain,
            "leftChild": mllib_ids.get(2 * node_id, -1),
            "rightChild": mllib_ids.get(2 * node_id + 1, -1),
            "split": {
                "featureIndex": -1 if is_leaf else node.feature,
                "leftCategoriesOrThreshold": [] if is_leaf else [node.threshold],
                "numCategories": -1,
            },
        }
