"""Clinical history features from diagnosis claims."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.functions.dates import whole_days_until
from upliftspark.functions.numeric import flag
from upliftspark.functions.sql import aggregate, literal, is_in, with_columns


def diagnoses(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and first/last dates by member and ICD code, keeping null codes."""
    return aggregate(
        claims.filter("member_id IS NOT NULL"),
        "member_id",
        "icd_code",
        claim_count="count(*)",
        first_diagnosis="min(diagnosis_date)",
        last_diagnosis="max(diagnosis_date)",
    )


def filter_priority_claims(
    claims: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Keep claims with a member ID and an exact priority code match, adding ``condition_name``."""
    cases = " ".join(
        f"WHEN {literal(c.icd_code)} THEN {literal(c.name)}" for c in rules.conditions
    )
    priority_claims = claims.filter(
        f"member_id IS NOT NULL AND {is_in('icd_code', rules.priority_codes)}"
    )
    return with_columns(priority_claims, condition_name=f"CASE icd_code {cases} END")


def _condition_aggregates(rules: FeatureRules) -> dict[str, str]:
    flags = {
        condition.flag_column: f"max({flag(f'icd_code = {literal(condition.icd_code)}')})"
        for condition in rules.conditions
    }
    count = " + ".join(flags.values())
    count_if_all = f"IF({count} = {len(flags)}, {len(flags)}, 0)"
    return flags | {
        "has_priority_condition": flag(f"{count} > 0"),
        "num_priority_conditions": (
            count if rules.count_each_condition else count_if_all
        ),
    }


def build_condition_features(
    claims: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build only the priority condition features, for members with a priority condition.

    The code filter is pushed down to the scan and only one shuffle is needed, so prefer this to
    ``claims_features`` for jobs that need only these flags.
    """
    return aggregate(
        filter_priority_claims(claims, rules),
        "member_id",
        **_condition_aggregates(rules),
    )


def claims_features(
    diagnoses_df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build ten features per member in ``diagnoses``. Includes claims after the observation end."""
    days_since_last = whole_days_until("max(last_diagnosis)", rules.observation_end)
    days_since_first = whole_days_until("min(first_diagnosis)", rules.observation_end)
    return aggregate(
        diagnoses_df,
        "member_id",
        total_claims="sum(claim_count)",
        distinct_diagnoses="count(icd_code)",
        **_condition_aggregates(rules),
        days_since_recent_diagnosis=f"coalesce({days_since_last}, 0L)",
        has_recent_diagnosis=flag(
            f"{days_since_last} <= {rules.recent_diagnosis_days}"
        ),
        days_since_first_diagnosis=f"coalesce({days_since_first}, 0L)",
    )
