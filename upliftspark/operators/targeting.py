"""Build outreach lists from treatment effects: priority, weighted uplift, rank and list size."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    Budget,
    FeatureRules,
    PriorityWeights,
)
from upliftspark.features.claims import build_condition_features
from upliftspark.features.matrix import join_feature_blocks
from upliftspark.features.tenure import with_tenure
from upliftspark.features.web import build_content_features
from upliftspark.functions.numeric import ratio_or_zero, sum_where
from upliftspark.functions.sql import aggregate, array, literal, project, with_columns
from upliftspark.models.base import ChurnModel
from upliftspark.operators.effects import EFFECT_COLUMNS, with_effects
from upliftspark.operators.knee import is_selected_sql, find_knees
from upliftspark.operators.ordering import (
    score_desc_sort_key,
    filter_top_k_candidates,
    with_rank,
    with_running_sums,
)
from upliftspark.runtime import materialize

PRIORITY_INPUTS = ("days_since_signup", "has_priority_condition", "health_content_pct")
PRIORITY_COLUMNS = (*PRIORITY_INPUTS, "tenure_norm", "priority_score")
LIST_COLUMNS = {
    "member_id": "bigint",
    **dict.fromkeys(EFFECT_COLUMNS, "double"),
    "days_since_signup": "bigint",
    "has_priority_condition": "int",
    "health_content_pct": "double",
    "tenure_norm": "double",
    "priority_score": "double",
    "weighted_uplift": "double",
    "rank": "bigint",
}


def priority_score(weights: PriorityWeights) -> str:
    return (
        f"({literal(weights.condition)} * has_priority_condition"
        f" + {literal(weights.content)} * health_content_pct"
        f" + {literal(weights.tenure)} * tenure_norm)"
    )


def weighted_uplift(weights: PriorityWeights) -> str:
    """Build an expression for CATE weighted by priority score and baseline churn probability."""
    return f"cate * {priority_score(weights)} * churn_prob_no_outreach"


def with_priority(
    members: DataFrame, tenures: DataFrame, weights: PriorityWeights
) -> DataFrame:
    """Add ``priority_score``, normalizing tenure by the maximum in ``tenures``."""
    (max_tenure,) = aggregate(
        tenures, longest="coalesce(max(days_since_signup), 0)"
    ).first()
    return with_columns(
        members,
        tenure_norm=ratio_or_zero("days_since_signup", literal(max_tenure)),
        priority_score=priority_score(weights),
    )


def priority_scores(
    roster: DataFrame,
    claims: DataFrame,
    web_visits: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    weights: PriorityWeights = DEFAULT_POLICY.weights,
) -> DataFrame:
    """Compute each member's priority score. Does not require a model, app log or page text."""
    tenures = with_tenure(roster, rules)
    members = join_feature_blocks(
        tenures,
        build_condition_features(claims, rules),
        build_content_features(web_visits, rules),
    )
    return project(
        with_priority(members, tenures, weights), "member_id", *PRIORITY_COLUMNS
    )


def targeting_effects(
    feature_matrix: DataFrame, model: ChurnModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Estimate treatment effects and select only the columns needed for targeting."""
    effects = with_effects(feature_matrix, model)
    return project(effects, "member_id", *EFFECT_COLUMNS, *PRIORITY_INPUTS, *keep)


def with_weighted_uplift(
    effects: DataFrame, weights: PriorityWeights = DEFAULT_POLICY.weights
) -> DataFrame:
    """Add priority and ``weighted_uplift`` to the materialized output of ``targeting_effects``."""
    members = with_priority(effects, effects, weights)
    return with_columns(members, weighted_uplift=weighted_uplift(weights))


def value_members(
    feature_matrix: DataFrame,
    model: ChurnModel,
    weights: PriorityWeights = DEFAULT_POLICY.weights,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute all ``LIST_COLUMNS`` except ``rank``.

    The effects are materialized so that the logs are read and scored only once.
    """
    return with_weighted_uplift(
        materialize(targeting_effects(feature_matrix, model, keep)), weights
    )


def rank_by_uplift(scored_df: DataFrame) -> DataFrame:
    """Add ``rank`` by descending weighted uplift. Members with negative uplift are kept."""
    return with_rank(scored_df, score_desc_sort_key("weighted_uplift"))


def accumulate_uplift(scored_df: DataFrame) -> DataFrame:
    """Rank as in ``rank_by_uplift`` and add the running sum required by ``net_value_curve``."""
    return with_running_sums(
        scored_df, score_desc_sort_key("weighted_uplift"), ["weighted_uplift"]
    )


def net_value_curve(cumulative_df: DataFrame, costs: Sequence[float]) -> DataFrame:
    """Compute cumulative net value by rank for each cost.

    A cost shifts every member's value equally, so one sort serves all costs.
    """
    exploded_costs = f"explode({array(literal(float(cost)) for cost in costs)})"
    return project(
        with_columns(cumulative_df, cost_per_member=exploded_costs),
        "cost_per_member",
        "rank",
        "member_id",
        net_value="weighted_uplift - cost_per_member",
        cumulative_uplift="running_weighted_uplift - rank * cost_per_member",
    )


def outreach_sizes(scored_df: DataFrame, costs: Sequence[float]) -> DataFrame:
    """Return the ``find_knees`` result for each ``cost_per_member``."""
    net_values = {
        float(cost): f"weighted_uplift - {literal(float(cost))}" for cost in costs
    }
    return find_knees(scored_df, net_values).withColumnRenamed(
        "scenario", "cost_per_member"
    )


def outreach_list(
    scored_df: DataFrame, cost_per_member: float = 0.0, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and rank members up to the knee point, filtering out the rest before the sort."""
    net_value = f"weighted_uplift - {literal(float(cost_per_member))}"
    knee = find_knees(scored_df, {"list": net_value}).first()
    return project(
        rank_by_uplift(scored_df.filter(is_selected_sql(knee, net_value))),
        *LIST_COLUMNS,
        *keep,
    )


def select_top_members(
    scored_df: DataFrame, k: int, member_count: int | None = None
) -> DataFrame:
    """Select and rank the top ``k`` members by weighted uplift.

    Ties at the cutoff are broken by ascending id. Only slightly more than ``k`` rows are shuffled,
    regardless of ties. ``member_count`` is the total number of members, if known.
    """
    candidates = filter_top_k_candidates(
        scored_df, "weighted_uplift", k, member_count, "member_id"
    )
    return rank_by_uplift(candidates).filter(f"rank <= {k}").drop("group_size")


def call_sheet(ranked_df: DataFrame) -> DataFrame:
    """Select the columns that the call team needs from the ranked members."""
    return project(
        ranked_df,
        "member_id",
        "rank",
        treatment_effect="cate",
        churn_risk_baseline="churn_prob_no_outreach",
    )


def build_compact_list(scored_df: DataFrame, k: int) -> DataFrame:
    """Build the ``call_sheet`` for the top ``k`` members."""
    projected_df = project(
        scored_df, "member_id", "weighted_uplift", "cate", "churn_prob_no_outreach"
    )
    return call_sheet(select_top_members(projected_df, k))


def budget_review(
    scored_df: DataFrame, selected_df: DataFrame, cost_per_member: float = 0.0
) -> DataFrame:
    """Return a one-row summary of whether a ``select_top_members`` list is too short or too long.

    ``net_value`` is the list's weighted uplift minus its cost, and ``best_net_value`` is the same
    total over all profitable members. ``profitable_left_out`` counts profitable members missing
    from the list, and ``unprofitable_listed`` counts unprofitable members on it. ``tied_left_out``
    counts members who tie at the cutoff and were excluded only by the id tie-breaker.
    """
    net_value = f"(weighted_uplift - {literal(float(cost_per_member))})"
    list_size, cutoff, list_net_value, profitable_count = aggregate(
        selected_df,
        size="count(*)",
        cutoff="min(weighted_uplift)",
        value=sum_where(net_value),
        profitable=f"count_if({net_value} > 0)",
    ).first()
    return aggregate(
        scored_df,
        members="count(*)",
        outreach_size=f"BIGINT({list_size})",
        cutoff_uplift=f"DOUBLE({literal(cutoff)})",
        net_value=literal(float(list_net_value)),
        best_net_value=sum_where(net_value, f"{net_value} > 0"),
        profitable_left_out=f"count_if({net_value} > 0) - {profitable_count}",
        unprofitable_listed=f"BIGINT({list_size - profitable_count})",
        tied_left_out=f"count_if(weighted_uplift >= {literal(cutoff)}) - {list_size}",
    )


def build_budget_list(scored_df: DataFrame, share: Fraction | float) -> DataFrame:
    """Select the top ``share`` of members, rounded up, with each one's share of the list's uplift."""
    uplifts = project(scored_df, "member_id", "weighted_uplift")
    member_count = scored_df.count()
    selected_df = select_top_members(
        uplifts, Budget(share=share).places(member_count), member_count
    )
    total_uplift = aggregate(selected_df, total="sum(weighted_uplift)").scalar()
    return project(
        selected_df.withColumn("total", total_uplift),
        "member_id",
        "weighted_uplift",
        uplift_share="try_divide(weighted_uplift, total)",
    )
