"""Queries for individual member feature groups and the full feature matrices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features import activity, app, care_gaps, claims, web
from upliftspark.features.matrix import get_feature_groups
from upliftspark.features.tenure import with_tenure
from upliftspark.functions.sql import literal, project
from upliftspark.plans.ingest import open_inputs
from upliftspark.plans.snapshots import backfill_features
from upliftspark.queries.common import (
    load_input,
    build_labelled_features,
    resolve_output_dir,
    load_population,
    build_scoring_features,
)
from upliftspark.runtime import union_all
from upliftspark.sources.runs import publish
from upliftspark.sources.schemas import LABELLED_INPUTS, SCORING_INPUTS

# Default backfill dates, as offsets in days before the end of the observation window.
BACKFILL_DAYS_BEFORE_END = (6, 3, 0)


def training_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write the training matrix: 39 features per labelled member, then treatment and label."""
    with publish(spark, resolve_output_dir(spark, output)) as run:
        return run.write_table(
            "training_matrix", build_labelled_features(spark, data_dir, rules)
        )


def scoring_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write the scoring matrix: the same features as in training, built from the scoring logs."""
    with publish(spark, resolve_output_dir(spark, output)) as run:
        return run.write_table(
            "scoring_matrix", build_scoring_features(spark, data_dir, rules)
        )


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    output: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Backfill point-in-time scoring features, using only records dated on or before each day."""
    days = days or [
        rules.observation_end - timedelta(offset) for offset in BACKFILL_DAYS_BEFORE_END
    ]
    population = load_population(spark, data_dir, SCORING_INPUTS)
    return backfill_features(population, days, resolve_output_dir(spark, output), rules)


def log_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference dates for the recency and weekly features of each app and web log."""
    specs = [
        LABELLED_INPUTS.app_usage,
        SCORING_INPUTS.app_usage,
        LABELLED_INPUTS.web_visits,
        SCORING_INPUTS.web_visits,
    ]
    rollups = [
        app.daily_sessions,
        app.daily_sessions,
        web.daily_visits,
        web.daily_visits,
    ]
    logs = open_inputs(spark, data_dir, specs)
    return union_all(
        project(
            activity.log_anchors(roll_up(log)),
            f"{literal(spec.table)} AS log_name",
            "*",
        )
        for spec, roll_up, log in zip(specs, rollups, logs, strict=True)
    )


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app sessions per member and day."""
    return app.daily_sessions(load_input(spark, data_dir, LABELLED_INPUTS.app_usage))


def app_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight engagement features for each member in the app log."""
    return app.app_features(daily_sessions(spark, data_dir))


def tenure_features(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return each labelled member's tenure, new and mature member flags, label and treatment."""
    members = with_tenure(load_input(spark, data_dir, LABELLED_INPUTS.roster), rules)
    return project(
        members, "member_id", *get_feature_groups(rules)["roster"], "churn", "outreach"
    )


def claims_features(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ten clinical features for each member with at least one claim."""
    diagnoses = claims.diagnoses(load_input(spark, data_dir, LABELLED_INPUTS.claims))
    return claims.claims_features(diagnoses, rules)


def url_parts(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Extract each visit's domain and category, and flag first-party and health site visits."""
    visits = web.tag_visits(
        load_input(spark, data_dir, LABELLED_INPUTS.web_visits), rules
    )
    url_columns = ("domain", "category", "is_own_site", "is_health_content")
    return project(visits, *web.VISIT_COLUMNS, *url_columns)


def visit_topics(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Tag each visit with one flag per priority topic, based on its text and URL category."""
    visits = web.tag_visits(
        load_input(spark, data_dir, LABELLED_INPUTS.web_visits), rules
    )
    return project(
        visits, *web.VISIT_COLUMNS, *(topic.flag_column for topic in rules.topics)
    )


def web_features(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ten browsing and health content features for each member in the web log."""
    daily_visits = web.daily_visits(
        load_input(spark, data_dir, LABELLED_INPUTS.web_visits), rules
    )
    return web.web_features(daily_visits, rules)


def interaction_features(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the eight diagnosis, web and app interaction features per labelled member."""
    matrix = build_labelled_features(spark, data_dir, rules)
    return project(matrix, "member_id", *get_feature_groups(rules)["interactions"])


def priority_condition_counts(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the actual priority condition count and alignment score with the model's features."""
    specs = [LABELLED_INPUTS.roster, LABELLED_INPUTS.claims, LABELLED_INPUTS.web_visits]
    return care_gaps.compute_condition_counts(
        *open_inputs(spark, data_dir, specs), rules
    )


def care_gap_members(
    spark: SparkSession, data_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Find scoring members with a priority diagnosis but no visits to related content."""
    specs = [SCORING_INPUTS.roster, SCORING_INPUTS.claims, SCORING_INPUTS.web_visits]
    return care_gaps.care_gaps(*open_inputs(spark, data_dir, specs), rules)
