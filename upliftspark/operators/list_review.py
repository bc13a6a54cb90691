"""Outreach list diagnostics: group profiles, baseline comparisons and weight sensitivity.

All functions take the result of ``targeting.value_members``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_POLICY, TargetingPolicy
from upliftspark.functions.numeric import sum_where
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    project,
    struct,
    with_columns,
)
from upliftspark.operators.knee import is_selected_sql, find_knees
from upliftspark.operators.ordering import score_desc_sort_key, with_rank
from upliftspark.operators.targeting import weighted_uplift
from upliftspark.runtime import map_concurrently, union_all

BASELINE_STRATEGIES = ("cate", "churn_prob_no_outreach")


def _mark_listed(
    member_values: DataFrame, cost_per_member: float
) -> tuple[DataFrame, int]:
    """Flag members up to the knee as ``listed``, and return the result with the list size."""
    net_value = f"weighted_uplift - {literal(float(cost_per_member))}"
    knee = find_knees(member_values, {"list": net_value}).first()
    return (
        with_columns(member_values, listed=is_selected_sql(knee, net_value)),
        knee.outreach_size,
    )


def list_profile(
    member_values: DataFrame, group_columns: Sequence[str], cost_per_member: float = 0.0
) -> DataFrame:
    """Compute each group's number of selected members, mean effect and mean baseline risk."""
    members, _ = _mark_listed(member_values, cost_per_member)
    return aggregate(
        members,
        *group_columns,
        members="count(*)",
        selected="count_if(listed)",
        selected_share="count_if(listed) / count(*)",
        mean_cate="avg(cate)",
        mean_baseline_risk="avg(churn_prob_no_outreach)",
    )


def compare_strategies(
    member_values: DataFrame, cost_per_member: float = 0.0
) -> DataFrame:
    """Compare lists of equal size selected by weighted uplift, raw effect and baseline risk."""
    scores = project(
        member_values, "member_id", "weighted_uplift", *BASELINE_STRATEGIES
    )
    members, list_size = _mark_listed(scores, cost_per_member)

    def summarize_selection(strategy: str, selected: DataFrame) -> DataFrame:
        return aggregate(
            selected,
            strategy=literal(strategy),
            selected="count(*)",
            total_cate="sum(cate)",
            total_weighted_uplift="sum(weighted_uplift)",
            mean_baseline_risk="avg(churn_prob_no_outreach)",
            shared_members="count_if(listed)",
        )

    def evaluate_baseline(strategy: str) -> DataFrame:
        return summarize_selection(
            strategy,
            with_rank(members, score_desc_sort_key(strategy)).filter(
                f"rank <= {list_size}"
            ),
        )

    baselines = map_concurrently(
        member_values.sparkSession, evaluate_baseline, BASELINE_STRATEGIES
    )
    return union_all(
        [summarize_selection("weighted_uplift", members.filter("listed")), *baselines]
    )


def weight_sensitivity(
    member_values: DataFrame, policy: TargetingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the list under ``policy`` with the lists obtained by setting each weight to 0.

    Each list is cut off at its own knee. All scenarios share three passes over the members, none
    of which sorts or shuffles member rows.
    """
    scenarios = {"default": policy.weights}
    for weight in fields(policy.weights):
        scenarios[f"no_{weight.name}"] = replace(policy.weights, **{weight.name: 0.0})
    cost = literal(float(policy.cost_per_member))
    net_values = {
        name: f"{weighted_uplift(weights)} - {cost}"
        for name, weights in scenarios.items()
    }
    knees = find_knees(member_values, net_values).collect()
    is_selected = {
        knee.scenario: is_selected_sql(knee, net_values[knee.scenario])
        for knee in knees
    }
    outcomes = array(
        struct(
            scenario=literal(knee.scenario),
            knee_found=literal(knee.knee_found),
            outreach_size=f"count_if({is_selected[knee.scenario]})",
            shared_members=f"count_if({is_selected[knee.scenario]} AND {is_selected['default']})",
            total_cate=sum_where("cate", is_selected[knee.scenario]),
        )
        for knee in knees
    )
    return aggregate(member_values, outcomes=outcomes).selectExpr("inline(outcomes)")
