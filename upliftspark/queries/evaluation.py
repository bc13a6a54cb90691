"""Queries that evaluate the saved churn model on the labelled population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.functions.sql import project
from upliftspark.models import inspection
from upliftspark.models.loading import load_model
from upliftspark.operators import metrics
from upliftspark.plans.corrections import calibrate_scores
from upliftspark.plans.ingest import open_population
from upliftspark.plans.validation import evaluate_model
from upliftspark.queries.common import (
    score_labelled_members,
    load_labelled_matrix_and_model,
    resolve_output_dir,
    resolve_model_path,
)
from upliftspark.sources.runs import publish
from upliftspark.sources.schemas import LABELLED_INPUTS


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each labelled member's churn probability and class, given their observed outreach."""
    scores = score_labelled_members(spark, data_dir, rules, model_path)
    return project(
        scores, "member_id", "churn", "outreach", "churn_prob", "predicted_churn"
    )


def roc_auc(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC, overall and per treatment arm."""
    return metrics.roc_auc_by_arm(
        score_labelled_members(spark, data_dir, rules, model_path)
    )


def roc_curve(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the ROC curve at every score threshold."""
    scores = score_labelled_members(spark, data_dir, rules, model_path)
    return metrics.roc_curve(metrics.threshold_sweep(scores))


def pr_curve(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the precision-recall curve at every score threshold."""
    scores = score_labelled_members(spark, data_dir, rules, model_path)
    return metrics.precision_recall_curve(metrics.threshold_sweep(scores))


def class_report(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Report precision, recall and F1 per class, with accuracy and macro and weighted averages."""
    return metrics.class_report(
        score_labelled_members(spark, data_dir, rules, model_path)
    )


def calibration_table(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compare predicted and observed churn per probability bin to show overprediction."""
    return metrics.calibration_table(
        score_labelled_members(spark, data_dir, rules, model_path)
    )


def calibrated_churn_scores(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Calibrate the scores to observed churn rates and save the calibration mapping."""
    with publish(spark, resolve_output_dir(spark, output)) as run:
        return calibrate_scores(
            score_labelled_members(spark, data_dir, rules, model_path), run
        )


def model_evaluation_from_csv(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate the saved model on labelled CSV inputs and publish the results."""
    model = load_model(spark, resolve_model_path(data_dir, model_path), rules)
    with publish(spark, resolve_output_dir(spark, output)) as run:
        return evaluate_model(
            open_population(data_dir, LABELLED_INPUTS, run, "csv"), model, run, rules
        )


def loss_by_tree_count(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the log loss after each boosting iteration to find where it stops improving."""
    matrix, model = load_labelled_matrix_and_model(spark, data_dir, rules, model_path)
    return inspection.loss_by_tree_count(matrix, model.to_ensemble(spark))


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Measure the increase in log loss when each model input is permuted across members."""
    matrix, model = load_labelled_matrix_and_model(spark, data_dir, rules, model_path)
    return inspection.permutation_importance(matrix, model.to_ensemble(spark))


def missing_log_impact(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Measure how model performance degrades when one of the three event logs is empty."""
    matrix, model = load_labelled_matrix_and_model(spark, data_dir, rules, model_path)
    return inspection.missing_log_impact(matrix, model, rules)
