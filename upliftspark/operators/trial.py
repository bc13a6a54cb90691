"""Randomized control group assignment and effect measurement for the outreach list.

Historical outreach was not randomized, so the model's effects assume no unmeasured confounding. A
random holdout from the list measures the true effect and gives the next model unbiased labels.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_TRIAL, TrialDesign
from upliftspark.functions.sql import aggregate, project, with_columns
from upliftspark.operators.ordering import with_rank

CONTACT = "contact"
CONTROL = "control"
UNLISTED = "unlisted"
ASSIGNMENT_COLUMNS = ("stratum", "arm", "outreach", "contact_probability")

# Critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def assign_arms(
    ranked_df: DataFrame, list_size: int, design: TrialDesign = DEFAULT_TRIAL
) -> DataFrame:
    """Add each member's ``stratum``, ``arm``, ``outreach`` and ``contact_probability``.

    The top ``list_size`` ranks are split into equal-sized strata. In each stratum, the members with
    the smallest seeded id hash fill the control share, rounded to the nearest member. Assignment is
    therefore independent of row order and file layout. Members outside the list are marked
    unlisted and are not shuffled.
    """
    stratum_expr = f"INT(({design.strata} * rank - 1) DIV {max(list_size, 1)}) + 1"
    hash_expr = f"xxhash64('trial', {design.seed}, member_id)"
    listed_df = with_columns(
        ranked_df.filter(f"rank <= {list_size}"), stratum=stratum_expr, draw=hash_expr
    )
    randomized_df = with_rank(
        listed_df.withColumnRenamed("rank", "place"), ["draw", "member_id"], ["stratum"]
    )

    control_share = Fraction(design.control_share).limit_denominator()
    rounding_numerator = (
        f"2 * {control_share.numerator} * group_size + {control_share.denominator}"
    )
    assigned_df = project(
        with_columns(
            randomized_df,
            controls=f"({rounding_numerator}) DIV {2 * control_share.denominator}",
        ),
        *ranked_df.drop("rank").columns,
        "place",
        "stratum",
        arm=f"IF(rank <= controls, '{CONTROL}', '{CONTACT}')",
        outreach="INT(rank > controls)",
        contact_probability="(group_size - controls) / group_size",
    )
    unlisted_df = with_columns(
        ranked_df.filter(f"rank > {list_size}"),
        stratum="INT(NULL)",
        arm=f"'{UNLISTED}'",
        outreach="0",
        contact_probability="0D",
    )
    return unlisted_df.unionByName(assigned_df.withColumnRenamed("place", "rank"))


def label_trial(assignment: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build a training roster from the assigned members with a known ``churn`` label.

    A member with multiple rows in ``outcomes`` is labelled as churned if any has ``churn = 1``.
    """
    labels = aggregate(
        outcomes.filter("churn IN (0, 1)"), "member_id", churn="INT(max(churn))"
    )
    return assignment.join(labels, "member_id")


def trial_effect(labelled_df: DataFrame) -> DataFrame:
    """Compute the churn reduction of contacted members versus controls, per stratum and overall.

    The overall row has a null ``stratum``. It weights strata by size and excludes any that are
    missing an arm. ``predicted_effect`` is the mean ``cate`` of the same members.
    """
    measures = {"members": "count(*)", "predicted_effect": "avg(cate)"}
    for arm in (CONTACT, CONTROL):
        arm_filter = f"FILTER (WHERE arm = '{arm}')"
        measures[f"{arm}_churn"] = f"avg(churn) {arm_filter}"
        measures[f"{arm}_variance"] = (
            f"try_divide(var_samp(churn) {arm_filter}, count(*) {arm_filter})"
        )
    strata = project(
        aggregate(labelled_df.filter("stratum IS NOT NULL"), "stratum", **measures),
        "stratum",
        "members",
        "predicted_effect",
        measured_effect=f"{CONTROL}_churn - {CONTACT}_churn",
        std_error=f"sqrt({CONTROL}_variance + {CONTACT}_variance)",
    )
    stratified_std_error = "sqrt(sum(pow(members * std_error, 2))) / sum(members)"
    overall = aggregate(
        strata.filter("measured_effect IS NOT NULL"),
        stratum="INT(NULL)",
        members="nvl(sum(members), 0)",
        predicted_effect="sum(members * predicted_effect) / sum(members)",
        measured_effect="sum(members * measured_effect) / sum(members)",
        std_error=f"IF(count(std_error) = count(*), {stratified_std_error}, NULL)",
    )
    return with_columns(
        strata.unionByName(overall),
        ci_low=f"measured_effect - {Z_SCORE_95} * std_error",
        ci_high=f"measured_effect + {Z_SCORE_95} * std_error",
    )
