"""Observed outcomes of the treatment and control groups, used to validate estimated effects.

Observed uplift is the churn rate of control (uncontacted) members minus the churn rate of
contacted members.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from upliftspark.config import DEFAULT_RULES, DEFAULT_TRAINING, FeatureRules
from upliftspark.features.claims import build_condition_features
from upliftspark.features.matrix import join_feature_blocks
from upliftspark.features.tenure import with_tenure
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    project,
    struct,
    with_columns,
)
from upliftspark.operators.ordering import score_desc_sort_key, with_rank
from upliftspark.runtime import create_small_dataframe

_ARM_COUNTS = {
    "contacted": "count_if(outreach = 1)",
    "controls": "count_if(outreach = 0)",
    "contacted_churners": "count_if(outreach = 1 AND churn = 1)",
    "control_churners": "count_if(outreach = 0 AND churn = 1)",
}
_CONTACTED_RATE = "try_divide(contacted_churners, contacted)"
_CONTROL_RATE = "try_divide(control_churners, controls)"
_OBSERVED_UPLIFT = f"{_CONTROL_RATE} - {_CONTACTED_RATE}"


def uplift_by_segment(
    roster: DataFrame, claims: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute observed uplift by tenure band and priority condition, labelling totals ``all``."""
    segments = aggregate(
        join_feature_blocks(
            with_tenure(roster, rules), build_condition_features(claims, rules)
        ),
        "tenure_band",
        "IF(has_priority_condition = 1, 'priority', 'other') AS condition_group",
        **_ARM_COUNTS,
    )
    with_totals = segments.cube("tenure_band", "condition_group").agg(
        *(F.sum(column).alias(column) for column in _ARM_COUNTS)
    )
    return project(
        with_totals.fillna("all"),
        "tenure_band",
        "condition_group",
        "contacted",
        "controls",
        contacted_churn_rate=_CONTACTED_RATE,
        control_churn_rate=_CONTROL_RATE,
        observed_uplift=_OBSERVED_UPLIFT,
    )


def uplift_by_selection(members: DataFrame) -> DataFrame:
    """Compute predicted, observed and weight-adjusted uplift for ``listed`` and omitted members.

    Always returns both rows, even if a group is empty. ``weight`` corrects for selection bias in
    historical outreach.
    """

    def build_summary_struct(selection: str, condition: str) -> str:
        def build_uplift_expr(weight: str) -> str:
            arm_filters = (
                f"FILTER (WHERE {condition} AND outreach = {outreach})"
                for outreach in (0, 1)
            )
            return " - ".join(
                f"sum({weight} * churn) {arm} / sum({weight}) {arm}"
                for arm in arm_filters
            )

        return struct(
            selection=literal(selection),
            members=f"count_if({condition})",
            contacted=f"count_if({condition} AND outreach = 1)",
            controls=f"count_if({condition} AND outreach = 0)",
            predicted_uplift=f"avg(cate) FILTER (WHERE {condition})",
            observed_uplift=build_uplift_expr("1"),
            adjusted_uplift=build_uplift_expr("weight"),
        )

    summaries = array(
        [
            build_summary_struct("listed", "listed"),
            build_summary_struct("omitted", "NOT listed"),
        ]
    )
    outcomes = aggregate(members, both=summaries).selectExpr("inline(both)")
    return with_columns(outcomes, churns_prevented="adjusted_uplift * members")


def qini_curve(effects: DataFrame) -> DataFrame:
    """Compute predicted and observed uplift for the top 1%, 2%, ... 100% of members by CATE.

    ``qini`` is the number of churns prevented among the contacted members within each cutoff.
    """
    percentile_totals = aggregate(
        with_rank(effects, score_desc_sort_key("cate")),
        "CAST(100 * (rank - 1) DIV group_size AS INT) + 1 AS first_percent",
        **_ARM_COUNTS,
        cate="sum(cate)",
    )
    cumulative_totals = aggregate(
        with_columns(
            percentile_totals, top_percent="explode(sequence(first_percent, 100))"
        ),
        "top_percent",
        **{column: f"sum({column})" for column in _ARM_COUNTS},
        predicted_uplift="sum(cate) / sum(contacted + controls)",
    )
    qini_numerator = (
        "DOUBLE(control_churners) * contacted - DOUBLE(contacted_churners) * controls"
    )
    return with_columns(
        cumulative_totals,
        observed_uplift=_OBSERVED_UPLIFT,
        qini=f"try_divide({qini_numerator}, controls)",
    )


def bootstrap_uplift(
    effects: DataFrame, num_resamples: int = 500, seed: int = DEFAULT_TRAINING.seed
) -> DataFrame:
    """Compute observed uplift per CATE quintile, with a 95% bootstrap confidence interval.

    When an arm is resampled with replacement, its churner count is exactly binomial. Resamples are
    therefore drawn on the driver from four counts per quintile, so ``num_resamples`` does not
    affect the work done on the cluster.
    """
    quintiles = aggregate(
        with_rank(effects, score_desc_sort_key("cate")),
        "CAST((5 * rank + group_size - 1) DIV group_size AS INT) AS quintile",
        **_ARM_COUNTS,
    )
    return create_small_dataframe(
        effects.sparkSession,
        (
            (
                row.quintile,
                row.contacted,
                row.controls,
                *_bootstrap_interval(row, num_resamples, seed),
            )
            for row in with_columns(
                quintiles, observed_uplift=_OBSERVED_UPLIFT
            ).collect()
        ),
        "quintile int, contacted bigint, controls bigint,"
        " observed_uplift double, std_error double, ci_low double, ci_high double",
    )


def _bootstrap_interval(
    counts: Row, num_resamples: int, seed: int
) -> list[float | None]:
    if counts.observed_uplift is None:
        return [None] * 4
    rng = np.random.default_rng([seed, counts.quintile])

    def sample_churn_rates(churners: int, arm_size: int) -> np.ndarray:
        return rng.binomial(arm_size, churners / arm_size, num_resamples) / arm_size

    control_rates = sample_churn_rates(counts.control_churners, counts.controls)
    uplifts = control_rates - sample_churn_rates(
        counts.contacted_churners, counts.contacted
    )
    bounds = np.percentile(uplifts, [2.5, 97.5]).tolist()
    return [counts.observed_uplift, float(uplifts.std(ddof=1)), *bounds]
