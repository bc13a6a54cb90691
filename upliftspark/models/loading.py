"""Load a churn model from any of the supported storage formats."""

from __future__ import annotations

from pyspark.sql import SparkSession

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.errors import ModelError
from upliftspark.features.matrix import get_model_inputs
from upliftspark.models.base import INPUT_NAMES_FILE, ChurnModel, load_input_names
from upliftspark.models.boosting import TREES_FOLDER, BoostedTrees
from upliftspark.models.ensemble import LEAF_COLUMNS, LEAVES_TABLE, TreeEnsemble
from upliftspark.sources import files
from upliftspark.sources.runs import current_run
from upliftspark.sources.tables import read_declared_columns, get_table_path

MODEL_FOLDER = "model"


def locate_model(spark: SparkSession, path: str) -> str:
    """Return the current run's model path if ``path`` is a job output folder, else ``path``."""
    run = current_run(spark, path)
    return run.path(MODEL_FOLDER) if run else path


def load_model(
    spark: SparkSession, path: str, rules: FeatureRules = DEFAULT_RULES
) -> ChurnModel:
    """Load a leaf table, a saved model, or the latest model published by a training job.

    Raises ``ModelError`` if a model input is neither a feature under ``rules`` nor outreach.
    """
    path = locate_model(spark, path)
    supported_inputs = get_model_inputs(rules)
    if not files.exists(spark, f"{path}/{INPUT_NAMES_FILE}"):
        return TreeEnsemble.from_table(
            read_declared_columns(spark, path, LEAF_COLUMNS), supported_inputs
        )

    inputs = load_input_names(spark, path)
    unknown_inputs = [name for name in inputs if name not in supported_inputs]
    if unknown_inputs:
        raise ModelError(f"The model names the unknown inputs {unknown_inputs}")
    if files.exists(spark, f"{path}/{TREES_FOLDER}"):
        return BoostedTrees.load(spark, path)
    leaves = read_declared_columns(
        spark, get_table_path(path, LEAVES_TABLE), LEAF_COLUMNS
    )
    return TreeEnsemble.from_table(leaves, inputs)
