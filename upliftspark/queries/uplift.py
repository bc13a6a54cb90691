"""Queries that estimate outreach treatment effects and validate them against observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    FeatureRules,
    TargetingPolicy,
)
from upliftspark.features.matrix import get_feature_names
from upliftspark.functions.sql import literal, project
from upliftspark.operators import effects, observed
from upliftspark.operators.feature_stats import covariate_balance
from upliftspark.plans.corrections import weigh_by_propensity
from upliftspark.plans.ingest import open_inputs
from upliftspark.plans.validation import backtest_targeting
from upliftspark.queries.common import (
    labelled_effects,
    build_labelled_features,
    load_labelled_matrix_and_model,
    resolve_output_dir,
    scoring_effects,
)
from upliftspark.runtime import map_concurrently, materialize, union_all
from upliftspark.sources.runs import publish
from upliftspark.sources.schemas import LABELLED_INPUTS


def _materialize_labelled_effects(
    spark: SparkSession, data_dir: str, rules: FeatureRules, model_path: str | None
) -> DataFrame:
    """Materialize the labelled members' treatment effects for multi-pass operators."""
    columns = ("member_id", "churn", "outreach", "cate", "cate_percentage_points")
    return materialize(
        project(labelled_effects(spark, data_dir, rules, model_path), *columns)
    )


def effect_summary(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the mean, median and positive share of CATE for labelled and for scoring members."""
    effect_loaders = {"labelled": labelled_effects, "scoring": scoring_effects}

    def summarize_population(population: str) -> DataFrame:
        effects_df = effect_loaders[population](spark, data_dir, rules, model_path)
        summary_df = effects.effect_summary(
            materialize(project(effects_df, "member_id", "cate"))
        )
        return project(summary_df, f"{literal(population)} AS population", "*")

    return union_all(map_concurrently(spark, summarize_population, effect_loaders))


def effect_histogram(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute a histogram of the labelled members' treatment effects with 50 equal-width bins."""
    return effects.effect_histogram(
        _materialize_labelled_effects(spark, data_dir, rules, model_path)
    )


def cumulative_effect(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the cumulative expected churns prevented over labelled members ranked by raw CATE."""
    return effects.cumulative_effect(
        _materialize_labelled_effects(spark, data_dir, rules, model_path)
    )


def qini_curve(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the Qini curve: observed churns prevented up to each percentile of the ranking."""
    return observed.qini_curve(
        _materialize_labelled_effects(spark, data_dir, rules, model_path)
    )


def bootstrap_uplift_interval(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the observed uplift in each CATE quintile."""
    return observed.bootstrap_uplift(
        _materialize_labelled_effects(spark, data_dir, rules, model_path)
    )


def outreach_backtest(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    output: str | None = None,
    costs: Sequence[float] = (0.0, 0.02),
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest the targeting policy on the labelled members to estimate churns prevented."""
    features_df, model = load_labelled_matrix_and_model(
        spark, data_dir, rules, model_path
    )
    with publish(spark, resolve_output_dir(spark, output)) as run:
        return backtest_targeting(features_df, model, costs, run, rules, policy.weights)


def observed_uplift_by_segment(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute observed uplift by tenure band and priority condition, without using a model."""
    roster_df, claims_df = open_inputs(
        spark, data_dir, [LABELLED_INPUTS.roster, LABELLED_INPUTS.claims]
    )
    return observed.uplift_by_segment(roster_df, claims_df, rules)


def outreach_covariate_balance(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Check covariate balance between treatment and control, as required for causal inference."""
    return covariate_balance(
        build_labelled_features(spark, data_dir, rules), get_feature_names(rules)
    )


def outreach_propensity(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Estimate each labelled member's outreach propensity score and inverse propensity weight."""
    roster_df, claims_df = open_inputs(
        spark, data_dir, [LABELLED_INPUTS.roster, LABELLED_INPUTS.claims]
    )
    with publish(spark, resolve_output_dir(spark, output)) as run:
        return weigh_by_propensity(roster_df, claims_df, run, rules)
