"""The feature matrix: one row per roster member, with all features in model input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.app import app_features, daily_sessions
from upliftspark.features.claims import claims_features, diagnoses
from upliftspark.features.tenure import with_tenure
from upliftspark.features.web import daily_visits, web_features
from upliftspark.functions.numeric import flag
from upliftspark.functions.sql import literal, project, with_columns
from upliftspark.sources.schemas import Population


def get_feature_groups(rules: FeatureRules = DEFAULT_RULES) -> dict[str, list[str]]:
    """Return feature names grouped by source."""
    return {
        "app_usage": [
            "total_sessions",
            "active_days",
            "avg_sessions_per_day",
            "pct_days_active",
            "max_sessions_single_day",
            "days_since_last_session",
            "sessions_last_7d",
            "week2_vs_week1_ratio",
        ],
        "roster": ["days_since_signup", "is_new_member", "is_mature_member"],
        "claims": [
            "total_claims",
            "distinct_diagnoses",
            *(condition.flag_column for condition in rules.conditions),
            "has_priority_condition",
            "num_priority_conditions",
            "days_since_recent_diagnosis",
            "has_recent_diagnosis",
            "days_since_first_diagnosis",
        ],
        "web_visits": [
            "total_web_visits",
            "web_active_days",
            "health_content_pct",
            "own_site_pct_of_health",
            *(topic.visits_column for topic in rules.topics),
            "days_since_last_web_visit",
            "web_visits_last_7d",
            "web_week2_vs_week1_ratio",
        ],
        "interactions": [
            *(condition.gap_column for condition in rules.conditions),
            "priority_condition_low_health_content",
            "app_and_web_declining",
            "content_alignment_score",
            "sessions_per_active_day",
            "recent_engagement_share",
        ],
    }


def get_feature_names(rules: FeatureRules = DEFAULT_RULES) -> list[str]:
    return [name for group in get_feature_groups(rules).values() for name in group]


def get_model_inputs(rules: FeatureRules = DEFAULT_RULES) -> list[str]:
    """Return the uplift model's input columns: all features, then the treatment."""
    return [*get_feature_names(rules), "outreach"]


def join_feature_blocks(roster: DataFrame, *blocks: DataFrame) -> DataFrame:
    """Left join per-member feature blocks to a roster, filling missing values with 0.

    Each block has one row per member, so skew in the logs cannot affect these joins, and its
    aggregation has already partitioned it by member.
    """
    joined, roster_columns = roster, roster.columns
    for block in blocks:
        joined = joined.join(block, "member_id", "left")
    zero_filled = {
        name: f"coalesce({name}, 0)"
        for name in joined.columns
        if name not in roster_columns
    }
    return project(joined, *roster_columns, **zero_filled)


def aligned_visits(rules: FeatureRules = DEFAULT_RULES) -> str:
    """Return SQL that sums a member's visits to topics matching their conditions."""
    terms = (f"{c.flag_column} * {c.topic.visits_column}" for c in rules.conditions)
    return f"({' + '.join(terms)})"


def with_interactions(
    members: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add or recompute the interaction features."""
    gap_flags = {
        c.gap_column: flag(f"{c.flag_column} = 1 AND {c.topic.visits_column} = 0")
        for c in rules.conditions
    }
    return with_columns(
        members,
        **gap_flags,
        priority_condition_low_health_content=flag(
            f"has_priority_condition = 1 AND health_content_pct < {literal(rules.low_health_share)}"
        ),
        app_and_web_declining=flag(
            "greatest(week2_vs_week1_ratio, web_week2_vs_week1_ratio) < 1"
        ),
        content_alignment_score=f"{aligned_visits(rules)} / (num_priority_conditions + 1)",
        sessions_per_active_day="total_sessions / (active_days + 1)",
        recent_engagement_share="sessions_last_7d / (total_sessions + 1)",
    )


def build_log_feature_blocks(
    app_usage: DataFrame,
    claims: DataFrame,
    web_visits: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
) -> list[DataFrame]:
    """Build a per-member feature block from each of the three logs."""
    return [
        app_features(daily_sessions(app_usage)),
        claims_features(diagnoses(claims), rules),
        web_features(daily_visits(web_visits, rules), rules),
    ]


def assemble_feature_matrix(
    roster: DataFrame,
    blocks: Sequence[DataFrame],
    rules: FeatureRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the feature matrix from precomputed log features. The roster may be a stream."""
    members = with_interactions(
        join_feature_blocks(with_tenure(roster, rules), *blocks), rules
    )
    return project(members, "member_id", *get_feature_names(rules), *keep)


def feature_matrix(
    population: Population,
    rules: FeatureRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per roster member: the ID, all features, then the roster columns in ``keep``.

    Features are never null. Log records for members missing from the roster produce no output
    rows, but still count towards the log's first and last date.
    """
    roster, *logs = population
    return assemble_feature_matrix(
        roster, build_log_feature_blocks(*logs, rules), rules, keep
    )


def repartition_by_member(matrix: DataFrame) -> DataFrame:
    """Repartition by member to parallelize expensive per-member work.

    A large matrix is already partitioned this way, so Spark adds no shuffle. A medium-sized one is
    built with broadcast joins and has only as many partitions as its roster has file splits.
    """
    return matrix.repartition("member_id")


def labelled_matrix(
    population: Population, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return the feature matrix with the treatment and label columns appended."""
    return feature_matrix(population, rules, keep=("outreach", "churn"))
