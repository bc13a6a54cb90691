"""Queries for reviewing the features and their underlying diagnosis and content rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.matrix import get_feature_names
from upliftspark.operators import feature_stats, rule_review
from upliftspark.plans.ingest import open_inputs
from upliftspark.queries.common import (
    load_input,
    build_labelled_features,
    build_scoring_features,
)
from upliftspark.runtime import run_concurrently
from upliftspark.sources.schemas import LABELLED_INPUTS


def feature_summary(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute summary statistics per feature to check completeness and spot outliers."""
    matrix = build_labelled_features(spark, data_dir, rules)
    return feature_stats.feature_summary(matrix, get_feature_names(rules))


def feature_auc_screen(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each feature's univariate AUC against the churn label."""
    matrix = build_labelled_features(spark, data_dir, rules)
    return feature_stats.feature_auc_screen(matrix, get_feature_names(rules))


def feature_correlations(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute pairwise Spearman rank correlations to find redundant features."""
    matrix = build_labelled_features(spark, data_dir, rules)
    return feature_stats.rank_correlations(matrix, get_feature_names(rules))


def feature_drift(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Measure each feature's distribution drift between the labelled and scoring populations."""
    labelled_df, scoring_df = run_concurrently(
        spark,
        lambda: build_labelled_features(spark, data_dir, rules),
        lambda: build_scoring_features(spark, data_dir, rules),
    )
    return feature_stats.feature_drift(
        labelled_df, scoring_df, get_feature_names(rules)
    )


def churn_by_diagnosis(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute prevalence and churn rate per diagnosis code to review the priority conditions."""
    roster, claims = open_inputs(
        spark, data_dir, [LABELLED_INPUTS.roster, LABELLED_INPUTS.claims]
    )
    return rule_review.churn_by_diagnosis(roster, claims, rules)


def content_reach_by_site(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Count visits, members and topic matches per domain and category to review content rules."""
    return rule_review.content_reach(
        load_input(spark, data_dir, LABELLED_INPUTS.web_visits), rules
    )
