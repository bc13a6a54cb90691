"""Shared query helpers for loading inputs, building features and scoring members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import FeatureRules, TargetingPolicy
from upliftspark.features.matrix import feature_matrix, labelled_matrix
from upliftspark.models.base import ChurnModel
from upliftspark.models.ensemble import LEAVES_TABLE
from upliftspark.models.loading import load_model
from upliftspark.operators.effects import with_churn_score, with_effects
from upliftspark.operators.targeting import value_members
from upliftspark.plans.ingest import open_inputs
from upliftspark.runtime import run_concurrently, new_scratch_path
from upliftspark.sources.schemas import (
    LABELLED_INPUTS,
    SCORING_INPUTS,
    InputSpec,
    PopulationInputs,
    Population,
)
from upliftspark.sources.tables import get_table_path


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def resolve_model_path(data_dir: str, model_path: str | None) -> str:
    return model_path or get_table_path(data_dir, LEAVES_TABLE)


def load_input(spark: SparkSession, data_dir: str, spec: InputSpec) -> DataFrame:
    """Load a single input from a data directory containing tables or CSV files."""
    return open_inputs(spark, data_dir, [spec])[0]


def load_population(
    spark: SparkSession, data_dir: str, inputs: PopulationInputs
) -> Population:
    return Population(*open_inputs(spark, data_dir, inputs))


def build_labelled_features(
    spark: SparkSession, data_dir: str, rules: FeatureRules
) -> DataFrame:
    return labelled_matrix(load_population(spark, data_dir, LABELLED_INPUTS), rules)


def build_scoring_features(
    spark: SparkSession, data_dir: str, rules: FeatureRules, keep: Sequence[str] = ()
) -> DataFrame:
    return feature_matrix(load_population(spark, data_dir, SCORING_INPUTS), rules, keep)


def load_labelled_matrix_and_model(
    spark: SparkSession, data_dir: str, rules: FeatureRules, model_path: str | None
) -> tuple[DataFrame, ChurnModel]:
    """Plan the labelled feature matrix and load the saved model concurrently."""
    matrix, model = run_concurrently(
        spark,
        lambda: build_labelled_features(spark, data_dir, rules),
        lambda: load_model(spark, resolve_model_path(data_dir, model_path), rules),
    )
    return matrix, model


def load_scoring_matrix_and_model(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules,
    model_path: str | None,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, ChurnModel]:
    """Plan the scoring feature matrix and load the saved model concurrently."""
    matrix, model = run_concurrently(
        spark,
        lambda: build_scoring_features(spark, data_dir, rules, keep),
        lambda: load_model(spark, resolve_model_path(data_dir, model_path), rules),
    )
    return matrix, model


def score_labelled_members(
    spark: SparkSession, data_dir: str, rules: FeatureRules, model_path: str | None
) -> DataFrame:
    return with_churn_score(
        *load_labelled_matrix_and_model(spark, data_dir, rules, model_path)
    )


def labelled_effects(
    spark: SparkSession, data_dir: str, rules: FeatureRules, model_path: str | None
) -> DataFrame:
    return with_effects(
        *load_labelled_matrix_and_model(spark, data_dir, rules, model_path)
    )


def scoring_effects(
    spark: SparkSession, data_dir: str, rules: FeatureRules, model_path: str | None
) -> DataFrame:
    return with_effects(
        *load_scoring_matrix_and_model(spark, data_dir, rules, model_path)
    )


def compute_member_values(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules,
    model_path: str | None,
    policy: TargetingPolicy,
    keep: Sequence[str] = (),
) -> DataFrame:
    matrix, model = load_scoring_matrix_and_model(
        spark, data_dir, rules, model_path, keep
    )
    return value_members(matrix, model, policy.weights, keep)
