"""Churn scores and treatment effects, from a model that takes outreach as an input.

The effect ``cate`` (conditional average treatment effect) is the churn probability without outreach
minus that with it, so a positive effect means that outreach helps. Models are fitted with churners
upweighted, which inflates the predicted probabilities: effects rank members well, but their sum is
not a literal count of retained members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.functions.numeric import flag
from upliftspark.functions.sql import aggregate, array, literal, project, with_columns
from upliftspark.models.base import ChurnModel
from upliftspark.operators.ordering import (
    score_desc_sort_key,
    median_between,
    median_bounds,
    with_running_sums,
)
from upliftspark.runtime import create_small_dataframe

EFFECT_COLUMNS = (
    "churn_prob_no_outreach",
    "churn_prob_with_outreach",
    "cate",
    "cate_percentage_points",
)
PREDICTED_CHURN = flag("churn_prob > 0.5D")


def with_churn_score(matrix: DataFrame, model: ChurnModel) -> DataFrame:
    """Add ``churn_prob`` and ``predicted_churn`` using each member's observed outreach."""
    return with_columns(
        model.score(matrix, "churn_prob"), predicted_churn=PREDICTED_CHURN
    )


def with_effects(
    matrix: DataFrame, model: ChurnModel, contacted_model: ChurnModel | None = None
) -> DataFrame:
    """Add the effect columns by scoring each member with and without outreach. Needs no shuffle.

    Observed outreach is ignored. If ``contacted_model`` is given, it predicts the probability with
    outreach.
    """
    control_scores = model.score(matrix, "churn_prob_no_outreach", outreach=0)
    return with_columns(
        (contacted_model or model).score(
            control_scores, "churn_prob_with_outreach", outreach=1
        ),
        cate="churn_prob_no_outreach - churn_prob_with_outreach",
        cate_percentage_points="100 * cate",
    )


def with_score_from_effects(effects: DataFrame) -> DataFrame:
    """Add the same columns as ``with_churn_score``, reusing the probabilities in ``effects``."""
    return with_columns(
        effects,
        churn_prob="IF(outreach = 1, churn_prob_with_outreach, churn_prob_no_outreach)",
        predicted_churn=PREDICTED_CHURN,
    )


def effect_summary(effects: DataFrame) -> DataFrame:
    """Compute the mean effect, its exact median and the share of positive effects.

    Member rows are not shuffled, but ``effects`` is read twice and should be materialized.
    """
    member_count, mean, bounds, positive_share = aggregate(
        effects,
        members="count(*)",
        mean="avg(cate)",
        bounds=median_bounds("cate"),
        positive_share=f"avg({flag('cate > 0')})",
    ).first()
    median = (
        median_between(effects, "cate", *bounds, member_count) if member_count else None
    )
    return create_small_dataframe(
        effects.sparkSession,
        [(member_count, mean, median, positive_share)],
        "members bigint, mean_cate double, median_cate double, positive_share double",
    )


def effect_histogram(effects: DataFrame, bins: int = 50) -> DataFrame:
    """Count members per equal-width bin of the effect in percentage points, including empty bins.

    The last bin includes the maximum. If all effects are equal, the range is widened by half a
    point on each side. ``effects`` is read twice.
    """
    percentage_points = project(effects, points="cate_percentage_points")
    low, high, mean = aggregate(
        percentage_points,
        low="coalesce(min(points), 0D)",
        high="coalesce(max(points), 0D)",
        mean="avg(points)",
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = [*(low + index * width for index in range(bins)), high]

    # Floating-point division can put a value near an edge in the wrong bin, so correct the
    # estimate by comparing against the edges.
    edges_sql = array(map(literal, edges))
    approx_bin = (
        f"least(CAST((points - {literal(low)}) / {literal(width)} AS INT), {bins - 1})"
    )
    exact_bin = f"guess + {flag(f'points >= {edges_sql}[guess]')} + {flag(f'points >= {edges_sql}[guess + 1]')}"
    counts = aggregate(
        with_columns(percentage_points, guess=approx_bin),
        f"least({exact_bin}, {bins}) AS bin",
        members="count(*)",
    )
    all_bins = create_small_dataframe(
        effects.sparkSession,
        ((index + 1, edges[index], edges[index + 1]) for index in range(bins)),
        "bin int, lower_edge double, upper_edge double",
    )
    return with_columns(
        all_bins.join(counts, "bin", "left"),
        members="coalesce(members, 0)",
        overall_mean=f"CAST({literal(mean)} AS DOUBLE)",
    )


def cumulative_effect(effects: DataFrame) -> DataFrame:
    """Compute the cumulative effect over members ranked by descending ``cate``."""
    ranked = with_running_sums(
        project(effects, "member_id", "cate"), score_desc_sort_key("cate"), ["cate"]
    )
    return project(ranked, "rank", "member_id", "cate", cumulative_cate="running_cate")
