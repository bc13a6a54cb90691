"""Member tenure features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.functions.dates import whole_days_until
from upliftspark.functions.numeric import flag
from upliftspark.functions.sql import with_columns


def with_tenure(roster: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add the three tenure features and the ``tenure_band`` column that reports group by.

    A null signup date sets all three features to 0, so the member is not flagged as new.
    """
    tenure_days = whole_days_until("signup_date", rules.observation_end)
    return with_columns(
        roster,
        tenure_band=f"""
            CASE WHEN signup_date IS NULL THEN 'unknown'
                 WHEN {tenure_days} <= {rules.new_member_days} THEN 'new'
                 WHEN {tenure_days} >= {rules.mature_member_days} THEN 'mature'
                 ELSE 'established' END""",
        days_since_signup=f"coalesce({tenure_days}, 0L)",
        is_new_member=flag("tenure_band = 'new'"),
        is_mature_member=flag("tenure_band = 'mature'"),
    )
