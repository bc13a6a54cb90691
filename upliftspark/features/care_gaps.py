"""Care gaps: priority diagnoses for which a member has viewed no related content."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.claims import build_condition_features, filter_priority_claims
from upliftspark.features.matrix import aligned_visits, join_feature_blocks
from upliftspark.features.web import build_content_features, topic_visits
from upliftspark.functions.sql import aggregate, array, literal, project


def care_gaps(
    roster: DataFrame,
    claims: DataFrame,
    web_visits: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per roster member and diagnosed condition with no related topic visits."""
    diagnoses = aggregate(
        filter_priority_claims(claims, rules),
        "member_id",
        "condition_name",
        claim_count="count(*)",
        last_diagnosis="max(diagnosis_date)",
    )
    visit_count_cases = " ".join(
        f"WHEN {literal(c.name)} THEN {c.topic.visits_column}" for c in rules.conditions
    )
    return (
        join_feature_blocks(
            diagnoses.join(roster, "member_id", "semi"),
            build_content_features(web_visits, rules),
        )
        .filter(f"CASE condition_name {visit_count_cases} END = 0")
        .selectExpr(*diagnoses.columns, "total_web_visits")
    )


def build_gap_events(
    claims: DataFrame, web_visits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Union gap-opening claims and gap-closing visits as counts keyed by member and condition.

    All transformations are stateless, so both inputs can be streaming DataFrames.
    """
    claim_events = project(
        filter_priority_claims(claims, rules),
        "member_id",
        "condition_name",
        claim_count="1L",
        first_diagnosis="diagnosis_date",
        topic_visits="0L",
    )
    conditions_expr = array(
        f"IF(topic = {literal(c.topic.name)}, {literal(c.name)}, NULL)"
        for c in rules.conditions
    )
    visit_events = project(
        topic_visits(web_visits.filter("member_id IS NOT NULL"), rules),
        "member_id",
        condition_name=f"explode({conditions_expr})",
        claim_count="0L",
        first_diagnosis="CAST(NULL AS TIMESTAMP_NTZ)",
        topic_visits="1L",
    )
    return claim_events.unionByName(visit_events.filter("condition_name IS NOT NULL"))


def compute_condition_counts(
    roster: DataFrame,
    claims: DataFrame,
    web_visits: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each member's actual priority condition count and alignment score to model inputs."""
    return project(
        join_feature_blocks(
            roster,
            build_condition_features(claims, rules),
            build_content_features(web_visits, rules),
        ),
        "member_id",
        condition_count=" + ".join(
            condition.flag_column for condition in rules.conditions
        ),
        num_priority_conditions="num_priority_conditions",
        aligned_visits=aligned_visits(rules),
        true_alignment_score="aligned_visits / (condition_count + 1)",
        content_alignment_score="aligned_visits / (num_priority_conditions + 1)",
    )
