"""Diagnosis and website statistics for reviewing the feature rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.claims import diagnoses
from upliftspark.features.web import tag_visits
from upliftspark.functions.numeric import flag
from upliftspark.functions.sql import aggregate, is_in, with_columns


def churn_by_diagnosis(
    roster: DataFrame, claims: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize claims, members, churn and prevalence per exact ICD code for roster members.

    Claims are pre-aggregated, so the join input has one row per member and code.
    """
    member_diagnoses = diagnoses(claims.filter("icd_code IS NOT NULL")).join(
        roster, "member_id"
    )
    code_counts = aggregate(
        member_diagnoses,
        "icd_code",
        claim_count="sum(claim_count)",
        members="count(*)",
        churners="count_if(churn = 1)",
    )
    return with_columns(
        code_counts.withColumn(
            "roster_size", aggregate(roster, size="count(*)").scalar()
        ),
        churn_rate="churners / members",
        prevalence="members / roster_size",
        is_priority=flag(is_in("icd_code", rules.priority_codes)),
    ).drop("roster_size")


def content_reach(
    web_visits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Count visits, exact distinct visitors and visits per topic, by domain and category.

    Pre-aggregating by member spreads the busiest domain across all tasks to avoid skew.
    """
    topic_aggs = {
        f"{topic.name}_visits": f"sum({topic.flag_column})" for topic in rules.topics
    }
    topic_aggs["untagged_visits"] = (
        f"count_if({' + '.join(t.flag_column for t in rules.topics)} = 0)"
    )
    member_visits = aggregate(
        tag_visits(web_visits, rules),
        "coalesce(domain, '(none)') AS domain",
        "coalesce(category, '(none)') AS category",
        "member_id",
        visits="count(*)",
        **topic_aggs,
    )
    return aggregate(
        member_visits,
        "domain",
        "category",
        visits="sum(visits)",
        members="count(member_id)",
        **{name: f"sum({name})" for name in topic_aggs},
    )
