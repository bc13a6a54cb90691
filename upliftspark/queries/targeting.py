"""Queries that use the saved model to rank scoring members and size the outreach list."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    DEFAULT_TRIAL,
    FeatureRules,
    TargetingPolicy,
    TrialDesign,
)
from upliftspark.features.matrix import get_feature_names
from upliftspark.functions.sql import project
from upliftspark.models.loading import load_model
from upliftspark.models.shapley import shapley_contributions
from upliftspark.operators import list_review, targeting
from upliftspark.operators.effects import EFFECT_COLUMNS
from upliftspark.operators.feature_stats import lower_medians
from upliftspark.operators.trial import ASSIGNMENT_COLUMNS
from upliftspark.plans.incremental import OUTREACH_LIST, refresh_outreach_list
from upliftspark.plans.ingest import open_inputs
from upliftspark.plans.snapshots import History
from upliftspark.plans.targeting import run_targeting
from upliftspark.plans.trial import plan_trial
from upliftspark.queries.common import (
    resolve_output_dir,
    load_population,
    scoring_effects,
    load_scoring_matrix_and_model,
    resolve_model_path,
    compute_member_values,
)
from upliftspark.runtime import run_concurrently
from upliftspark.sources.schemas import SCORING_INPUTS
from upliftspark.sources.store import Store


def outreach_targeting(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    output: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the targeting job and return the published outreach list."""
    model_path = resolve_model_path(data_dir, model_path)
    output = resolve_output_dir(spark, output)
    return run_targeting(spark, data_dir, model_path, output, rules, policy)


def outreach_targeting_from_csv(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    output: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the targeting job on the scoring population's raw CSV deliveries."""
    model_path = resolve_model_path(data_dir, model_path)
    output = resolve_output_dir(spark, output)
    return run_targeting(
        spark, data_dir, model_path, output, rules, policy, input_format="csv"
    )


def outreach_list_refresh(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    output: str | None = None,
    days_earlier: int = 3,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh the stored outreach list and return the added, kept and dropped members.

    If no list is stored yet, initialize it from the snapshot ``days_earlier`` days before the end
    of the observation window.
    """
    history, model = run_concurrently(
        spark,
        lambda: History(load_population(spark, data_dir, SCORING_INPUTS), rules),
        lambda: load_model(spark, resolve_model_path(data_dir, model_path), rules),
    )
    output_dir = resolve_output_dir(spark, output)
    snapshot_date = rules.observation_end - timedelta(days_earlier)

    def build_outreach_list(features_df: DataFrame) -> DataFrame:
        member_values_df = targeting.value_members(features_df, model, policy.weights)
        return targeting.outreach_list(member_values_df, policy.cost_per_member)

    def initialize_list_if_missing() -> None:
        if not Store(spark, output_dir).has_table(OUTREACH_LIST):
            refresh_outreach_list(
                build_outreach_list(history.features_as_of(snapshot_date)), output_dir
            )

    _, new_list_df = run_concurrently(
        spark,
        initialize_list_if_missing,
        lambda: build_outreach_list(history.features()),
    )
    return refresh_outreach_list(new_list_df, output_dir)


def treatment_effects(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Estimate how much outreach lowers each scoring member's churn probability."""
    effects_df = scoring_effects(spark, data_dir, rules, model_path)
    return project(effects_df, "member_id", *EFFECT_COLUMNS)


def priority_scores(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute scoring members' business priority from diagnosis, health content use and tenure."""
    sources = [SCORING_INPUTS.roster, SCORING_INPUTS.claims, SCORING_INPUTS.web_visits]
    return targeting.priority_scores(
        *open_inputs(spark, data_dir, sources), rules, policy.weights
    )


def ranked_members(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank all scoring members by weighted uplift (CATE * priority score * baseline risk)."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    columns = (
        "member_id",
        "cate",
        "churn_prob_no_outreach",
        "priority_score",
        "weighted_uplift",
    )
    return project(
        targeting.rank_by_uplift(project(member_values_df, *columns)), *columns, "rank"
    )


def net_value_curve(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    costs: Sequence[float] = (0.0, 0.02),
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the cumulative net value of contacting members in rank order, per contact cost."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    ranked_df = targeting.accumulate_uplift(
        project(member_values_df, "member_id", "weighted_uplift")
    )
    return targeting.net_value_curve(ranked_df, costs)


def outreach_size(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Size the outreach list at the knee point of the cumulative uplift curve, net of cost."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    return project(
        targeting.outreach_sizes(member_values_df, [policy.cost_per_member]),
        "members",
        "knee_found",
        "outreach_size",
        cutoff_uplift="cutoff_value",
        cumulative_uplift="selected_value",
        total_uplift="total_value",
    )


def outreach_size_by_cost(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    costs: Sequence[float] = (0.0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2),
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the knee point and the number of profitable members for each contact cost."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    return project(
        targeting.outreach_sizes(member_values_df, costs),
        "cost_per_member",
        "knee_found",
        "outreach_size",
        "selected_value AS net_value_at_size",
        "profitable_members",
        "best_net_value",
    )


def compact_outreach_list(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    count: int = 500,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a call list of the top ``count`` members with only rank, CATE and baseline risk."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    return targeting.build_compact_list(member_values_df, count)


def budget_outreach_list(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    share: Fraction = Fraction(1, 10),
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the top ``share`` of members, sizing the list by budget instead of the knee point."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    return targeting.build_budget_list(member_values_df, share)


def outreach_trial_plan(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    output: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
    design: TrialDesign = DEFAULT_TRIAL,
) -> DataFrame:
    """Randomize the outreach list into treatment and control groups, stratified by rank decile."""
    model_path = resolve_model_path(data_dir, model_path)
    output = resolve_output_dir(spark, output)
    assignments_df = plan_trial(
        spark, data_dir, model_path, output, design, rules, policy
    )
    return project(assignments_df, "member_id", "rank", "cate", *ASSIGNMENT_COLUMNS)


def outreach_reasons(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each feature's Shapley contribution to each selected member's risk and CATE.

    Contributions are relative to a baseline member with median feature values.
    """
    features_df, model = load_scoring_matrix_and_model(
        spark, data_dir, rules, model_path
    )
    feature_names = get_feature_names(rules)
    extra_features = [
        name for name in feature_names if name not in targeting.PRIORITY_INPUTS
    ]
    member_values_df = targeting.value_members(
        features_df, model, policy.weights, keep=extra_features
    )
    selected_df, baseline = run_concurrently(
        spark,
        lambda: targeting.outreach_list(
            member_values_df, policy.cost_per_member, keep=extra_features
        ),
        lambda: dict.fromkeys(feature_names, 0.0)
        | lower_medians(member_values_df, feature_names),
    )
    return shapley_contributions(
        selected_df, model.to_ensemble(spark), baseline, ["member_id", "rank"]
    )


def uplift_vs_risk_targeting(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare targeting by weighted uplift, raw CATE and churn risk at the same list size."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    return list_review.compare_strategies(member_values_df, policy.cost_per_member)


def priority_weight_sensitivity(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure the outreach list's sensitivity to each of the three priority weights."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    return list_review.weight_sensitivity(member_values_df, policy)


def outreach_list_profile(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize outreach list coverage by tenure band and priority condition."""
    member_values_df = compute_member_values(
        spark, data_dir, rules, model_path, policy, keep=["tenure_band"]
    )
    group_columns = ["tenure_band", "has_priority_condition"]
    return list_review.list_profile(
        member_values_df, group_columns, policy.cost_per_member
    )
