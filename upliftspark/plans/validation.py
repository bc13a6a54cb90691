"""Jobs that validate a stored model and its targeting policy against observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    FeatureRules,
    PriorityWeights,
)
from upliftspark.features.matrix import labelled_matrix
from upliftspark.functions.sql import aggregate, literal, project, with_columns
from upliftspark.models import propensity
from upliftspark.models.base import ChurnModel
from upliftspark.operators import effects, metrics, targeting
from upliftspark.operators.observed import uplift_by_selection
from upliftspark.runtime import run_concurrently, create_small_dataframe, union_all
from upliftspark.sources.runs import Run
from upliftspark.sources.schemas import Population, to_ddl

EVALUATION_COLUMNS = {
    "members": "bigint",
    "churners": "bigint",
    "auc": "double",
    **dict.fromkeys(metrics.CONFUSION_COUNTS, "bigint"),
    **dict.fromkeys(("mean_cate", "median_cate", "positive_share"), "double"),
}


def evaluate_model(
    population: Population,
    model: ChurnModel,
    run: Run,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate a model on labelled members and return a single row of metrics.

    Also writes the feature matrix, scores, curves and classification report.
    """
    matrix = run.write_table("labelled_matrix", labelled_matrix(population, rules))
    scores = effects.with_score_from_effects(effects.with_effects(matrix, model))
    columns = ("member_id", "churn", "outreach", "churn_prob", "predicted_churn")
    members = run.write_table(
        "member_scores", project(scores, *columns, *effects.EFFECT_COLUMNS)
    )
    sweep = metrics.threshold_sweep(members)
    auc, counts, summary, *_ = run_concurrently(
        run.spark,
        lambda: metrics.roc_auc(sweep).first(),
        lambda: aggregate(
            members, **metrics.CLASS_COUNTS, **metrics.CONFUSION_COUNTS
        ).first(),
        lambda: effects.effect_summary(members).first(),
        lambda: run.write_table("class_report", metrics.class_report(members)),
        lambda: run.write_table("roc_curve", metrics.roc_curve(sweep)),
        lambda: run.write_table("pr_curve", metrics.precision_recall_curve(sweep)),
        lambda: run.write_table("effect_histogram", effects.effect_histogram(members)),
        lambda: run.write_table(
            "cumulative_effect", effects.cumulative_effect(members)
        ),
    )
    metric_values = auc.asDict() | counts.asDict() | summary.asDict()
    record = [metric_values[name] for name in EVALUATION_COLUMNS]
    evaluation = create_small_dataframe(run.spark, [record], to_ddl(EVALUATION_COLUMNS))
    run.report("evaluation", evaluation)
    return evaluation


def backtest_targeting(
    matrix: DataFrame,
    model: ChurnModel,
    costs: Sequence[float],
    run: Run,
    rules: FeatureRules = DEFAULT_RULES,
    weights: PriorityWeights = DEFAULT_POLICY.weights,
) -> DataFrame:
    """Target labelled members at each cost and measure uplift for selected and unselected members.

    Outcomes and past outreach do not leak into the selection. Members are scored and sorted once
    for all costs.
    """
    matrix = propensity.with_tenure_years(matrix)
    observed_cols = ("churn", "outreach", *propensity.get_propensity_inputs(rules))
    passthrough_cols = [
        name for name in observed_cols if name not in targeting.PRIORITY_INPUTS
    ]
    scored = targeting.value_members(matrix, model, weights, passthrough_cols)
    ranked, knees, propensity_model = run_concurrently(
        run.spark,
        lambda: targeting.rank_by_uplift(scored),
        lambda: run.report("outreach_sizes", targeting.outreach_sizes(scored, costs)),
        lambda: propensity.fit_propensity(scored, rules),
    )
    weighted = propensity_model.with_weights(ranked)
    outreach_lists = []
    outcomes = []
    for knee in knees:
        cost_expr = f"{literal(knee.cost_per_member)} AS cost_per_member"
        members = with_columns(weighted, listed=f"rank <= {knee.outreach_size}")
        selected = members.filter("listed")
        outreach_lists.append(
            project(selected, cost_expr, *targeting.LIST_COLUMNS, "churn", "outreach")
        )
        outcomes.append(project(uplift_by_selection(members), cost_expr, "*"))
    run.write_table("outreach_lists", union_all(outreach_lists))
    return run.write_table("backtest", union_all(outcomes))
