"""Class-weighted gradient-boosted trees, as MLlib models."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from upliftspark.config import DEFAULT_TRAINING, TrainingSettings
from upliftspark.errors import InputError
from upliftspark.functions.sql import array, literal, project
from upliftspark.models import binned, ensemble, histograms
from upliftspark.models.base import load_input_names, require_inputs, save_input_names
from upliftspark.models.ensemble import Leaf, SplitCondition, TreeEnsemble
from upliftspark.operators.metrics import class_balance
from upliftspark.runtime import materialize

logger = logging.getLogger(__name__)

TREES_FOLDER = "trees"

# MLlib's debug string lists nodes in pre-order, with values at full precision.
LISTED_NODE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<prediction>\S+)"
)

# Boosting runs a Spark job per tree level, so tasks need enough rows to offset scheduling overhead.
# The upper bound keeps each cached partition of the training set small.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000

# Each concurrent fit gets at least this many tasks, unless it would use fewer when running alone.
MIN_SHARED_TASKS = 4

# At or above this row count, histogram-based training produces the same model faster than MLlib.
MIN_BINNED_ROWS = 50_000

# Child weight is the sum of log-loss Hessians, which is at most 0.25 per unit of row weight.
# MLlib constrains the fraction of total row weight instead, and requires it to be below 0.5.
CURVATURE_PER_WEIGHT = 0.25
MAX_CHILD_SHARE = 0.49


class _LazyTreesModel(GBTClassificationModel):
    """A model that creates the Python wrappers for its trees lazily.

    PySpark otherwise creates them along with the model, which takes about 70 JVM calls per tree.
    """

    trees = property(GBTClassificationModel.trees.func)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> _LazyTreesModel:
        model = cls(GBTClassificationModel.read().session(spark)._jread.load(folder))
        model._transfer_params_from_java()
        return model


class _BoostingEstimator(GBTClassifier):
    def _create_model(self, java_model) -> _LazyTreesModel:
        return _LazyTreesModel(java_model)

    def check_settings(self) -> None:
        """Raise an error for out-of-range parameters, as ``fit`` would."""
        self._transfer_params_to_java()


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted MLlib model and the names of its inputs, in vector order."""

    fitted: GBTClassificationModel
    inputs: Sequence[str]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        model = _LazyTreesModel.from_folder(spark, f"{folder}/{TREES_FOLDER}")
        return cls(model, load_input_names(spark, folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.fitted.write().session(spark).save(f"{folder}/{TREES_FOLDER}")
        save_input_names(spark, folder, self.inputs)

    def score(self, members: DataFrame, output: str, **fixed: float) -> DataFrame:
        require_inputs(members, self.inputs, fixed)
        if self._leaf_count() >= ensemble.MIN_BATCHED_LEAVES:
            return self._score_as_leaves(members, output, fixed)
        scored_df = self.fitted.transform(
            members.withColumn("_inputs", _build_feature_vector(self.inputs, **fixed))
        )
        return scored_df.withColumn(output, vector_to_array("_classes")[1]).drop(
            "_inputs", "_classes"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total split gain."""
        importances = self.fitted.featureImportances.toArray().tolist()
        return dict(zip(self.inputs, importances, strict=True))

    def to_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        """Return the model as a cached ``TreeEnsemble``, built without file I/O or a Spark job."""
        return self._ensemble

    @cached_property
    def _ensemble(self) -> TreeEnsemble:
        """Parse MLlib's trees, which sum to half the log-odds and send values <= threshold left."""
        nodes = LISTED_NODE.finditer(self.fitted.toDebugString)

        def iter_leaves(
            weight: float, path: tuple[SplitCondition, ...]
        ) -> Iterator[Leaf]:
            node = next(nodes)
            if node["prediction"]:
                yield Leaf(path, 2 * weight * float(node["prediction"]))
                return
            feature = self.inputs[int(node["feature"])]
            threshold = math.nextafter(float(node["threshold"]), math.inf)
            yield from iter_leaves(
                weight, (*path, SplitCondition(feature, threshold, True))
            )
            yield from iter_leaves(
                weight, (*path, SplitCondition(feature, threshold, False))
            )

        weights = enumerate(self.fitted.treeWeights, start=1)
        return TreeEnsemble(
            {i: list(iter_leaves(weight, ())) for i, weight in weights}, self.inputs
        )

    def _leaf_count(self) -> int:
        return (self.fitted.totalNumNodes + self.fitted.getNumTrees) // 2

    def _score_as_leaves(
        self, members: DataFrame, output: str, fixed: Mapping[str, float]
    ) -> DataFrame:
        """Score via ``TreeEnsemble``, matching MLlib up to rounding. Nulls raise, as in MLlib."""
        scored_df = self.to_ensemble(members.sparkSession).score(
            members, "_probability", **fixed
        )
        null_checks = (f"{fixed.get(name, name)} IS NULL" for name in self.inputs)
        error_sql = "raise_error('Model inputs must not be null')"
        validated_prob = expr(
            f"IF({' OR '.join(null_checks)}, {error_sql}, _probability)"
        )
        return scored_df.withColumn(output, validated_prob).drop("_probability")


def fit_boosted_trees(
    members: DataFrame,
    inputs: Sequence[str],
    positive_weight: float,
    settings: TrainingSettings = DEFAULT_TRAINING,
    label: str = "churn",
    key: str = "member_id",
    side_by_side: int = 1,
    at_once: int = 1,
) -> BoostedTrees:
    """Fit a classifier for a 0/1 ``label``, weighting positive rows by ``positive_weight``.

    Rows are partitioned and sorted by ``key``, so the same data and settings give the same model
    regardless of row order and cluster size. MLlib checkpoints its intermediate predictions in the
    shared folder, so losing an executor means recomputing at most a few trees.

    ``side_by_side`` concurrent fits divide the task count of a single fit. Each tree level runs an
    all-to-all shuffle, so more tasks would only slow them down. MLlib samples rows per partition,
    so this value affects the fitted model, just as the seed does.

    MLlib samples features per split rather than per tree, and does not regularize leaf values.

    Large fits are delegated to ``binned``, which grows the same trees from the same samples. There,
    ``at_once`` concurrent fits share the cluster's cores; unlike ``side_by_side``, this does not
    affect sampling.
    """
    members = project(members, *inputs, member_id=key, churn=label)
    if settings.max_fit_rows is not None:
        hash_bucket = f"pmod(xxhash64('fit', {settings.seed}, member_id), {max(members.count(), 1)})"
        members = members.filter(f"{hash_bucket} < {settings.max_fit_rows}")
    class_counts = class_balance(members).first()
    if not (class_counts.churners and class_counts.non_churners):
        raise InputError("Fitting a churn model needs both churners and non-churners")

    num_tasks = _choose_task_count(
        class_counts.members, settings.fit_tasks, side_by_side
    )
    partitioned_df = (
        members.repartition(num_tasks, "member_id")
        if num_tasks > 1
        else members.repartition(1)
    )
    train_df = partitioned_df.sortWithinPartitions("member_id").select(
        _build_feature_array(inputs).alias("_inputs"),
        "churn",
        expr(f"IF(churn = 1, {literal(positive_weight)}, 1D) AS weight"),
    )
    total_weight = class_counts.churners * positive_weight + class_counts.non_churners
    min_child_fraction = settings.min_child_weight / CURVATURE_PER_WEIGHT / total_weight
    if min_child_fraction > MAX_CHILD_SHARE:
        logger.warning(
            "Too few rows for min_child_weight; a child needs only half of them"
        )
    estimator = _BoostingEstimator(
        featuresCol="_inputs",
        labelCol="churn",
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.feature_sample)),
        minWeightFractionPerNode=min(min_child_fraction, MAX_CHILD_SHARE),
        seed=settings.seed,
    )
    train_df = materialize(train_df)
    if _supports_binning(class_counts, positive_weight, settings):
        estimator.check_settings()
        min_fraction = estimator.getMinWeightFractionPerNode()
        num_fits = max(side_by_side, at_once)
        trees = binned.fit_binned_trees(
            train_df, positive_weight, min_fraction, settings, num_fits
        )
        model_path = binned.save_for_mllib(
            members.sparkSession, trees, estimator, len(inputs)
        )
        model = _LazyTreesModel.from_folder(members.sparkSession, model_path)
    else:
        model = estimator.fit(
            train_df.withColumn("_inputs", array_to_vector("_inputs"))
        )
    model.setProbabilityCol("_classes").setRawPredictionCol("").setPredictionCol("")
    return BoostedTrees(model, tuple(inputs))


def _supports_binning(
    class_counts: Row, positive_weight: float, settings: TrainingSettings
) -> bool:
    """Check whether ``binned`` applies. Non-binary labels and non-positive weights go to MLlib."""
    return (
        class_counts.churners + class_counts.non_churners
        == class_counts.members
        >= MIN_BINNED_ROWS
        and 0 < positive_weight < math.inf
        and settings.trees > 0
        and settings.max_depth <= histograms.MAX_DEPTH
    )


def _build_feature_array(inputs: Sequence[str], **fixed: float) -> Column:
    return expr(array(f"DOUBLE({fixed.get(name, name)})" for name in inputs))


def _build_feature_vector(inputs: Sequence[str], **fixed: float) -> Column:
    return array_to_vector(_build_feature_array(inputs, **fixed))


def _choose_task_count(rows: int, requested_tasks: int, side_by_side: int) -> int:
    target_tasks = min(math.ceil(rows / MIN_ROWS_PER_TASK), requested_tasks)
    tasks_per_fit = max(
        math.ceil(target_tasks / side_by_side), min(target_tasks, MIN_SHARED_TASKS)
    )
    return max(tasks_per_fit, math.ceil(rows / MAX_ROWS_PER_TASK))
