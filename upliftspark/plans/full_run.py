"""End-to-end job that runs training and targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    DEFAULT_TRAINING,
    FeatureRules,
    TargetingPolicy,
    TrainingSettings,
)
from upliftspark.features.matrix import feature_matrix
from upliftspark.operators.targeting import value_members
from upliftspark.plans.ingest import InputFormat, open_population, report_row_counts
from upliftspark.plans.targeting import write_outreach_list
from upliftspark.plans.training import evaluate, fit_uplift_model
from upliftspark.runtime import run_concurrently
from upliftspark.sources.runs import publish
from upliftspark.sources.schemas import LABELLED_INPUTS, SCORING_INPUTS


def run_training_and_targeting(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: FeatureRules = DEFAULT_RULES,
    settings: TrainingSettings = DEFAULT_TRAINING,
    policy: TargetingPolicy = DEFAULT_POLICY,
    input_format: InputFormat = "auto",
) -> DataFrame:
    """Train an uplift model on labelled members and return the scoring population's outreach list.

    All eight inputs are validated before training starts. The model, evaluation and list are
    published together and replace those of the previous run. Scoring features are built
    concurrently with training, but are never used to fit the model.
    """
    with publish(spark, output_folder) as run:
        labelled = open_population(input_folder, LABELLED_INPUTS, run, input_format)
        scoring = open_population(input_folder, SCORING_INPUTS, run, input_format)
        (model, labelled_matrix), scoring_matrix, *_ = run_concurrently(
            spark,
            lambda: fit_uplift_model(labelled, run, rules, settings),
            lambda: run.write_table("scoring_matrix", feature_matrix(scoring, rules)),
            lambda: report_row_counts(labelled, LABELLED_INPUTS, run),
            lambda: report_row_counts(scoring, SCORING_INPUTS, run),
        )
        scored = value_members(scoring_matrix, model, policy.weights)
        outreach_list, _ = run_concurrently(
            spark,
            lambda: write_outreach_list(scored, policy.cost_per_member, run),
            lambda: evaluate(model, labelled_matrix, run),
        )
        return outreach_list
