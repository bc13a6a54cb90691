"""Sensitivity of effects, ranks and outreach list size to sampling noise in the training data.

The model is refitted on bootstrap resamples of the labelled members, and each fit targets the
scoring population independently. Both feature matrices are built once, and fits run concurrently.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    DEFAULT_TRAINING,
    FeatureRules,
    TargetingPolicy,
    TrainingSettings,
)
from upliftspark.errors import InputError
from upliftspark.features.matrix import feature_matrix
from upliftspark.functions.sql import aggregate, array, project, with_columns
from upliftspark.models.base import ChurnModel
from upliftspark.operators import targeting
from upliftspark.operators.splits import resampled, times_drawn
from upliftspark.plans.training import build_training_set
from upliftspark.runtime import map_concurrently, run_concurrently, union_all
from upliftspark.sources.runs import Run
from upliftspark.sources.schemas import Population

VALUE_COLUMNS = ("churn_prob_no_outreach", "cate", "priority_score", "weighted_uplift")

# Tasks are divided as if this many fits ran concurrently. Using the number of resamples instead
# would mean that adding a resample changes the models fitted on the others.
MAX_CONCURRENT_FITS = 5


def list_stability(
    labelled: Population,
    scoring: Population,
    run: Run,
    num_resamples: int = 5,
    rules: FeatureRules = DEFAULT_RULES,
    settings: TrainingSettings = DEFAULT_TRAINING,
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per ``resample`` and scoring member, with their rank and ``listed`` flag.

    ``times_listed``, ``cate_mean`` and ``cate_std`` aggregate each member's rows across resamples.
    Every fit uses the class weight of the full roster. Raises ``InputError`` before any fit if a
    resample is missing a class.
    """
    if num_resamples < 2:
        raise ValueError("A spread needs at least two resamples")
    resample_ids = range(1, num_resamples + 1)
    _require_both_classes(labelled.roster, resample_ids, settings.seed)
    training, members = run_concurrently(
        run.spark,
        lambda: build_training_set(labelled, run, rules),
        lambda: run.write_table("scoring_matrix", feature_matrix(scoring, rules)),
    )

    def fit_and_rank(resample_id: int) -> DataFrame:
        sample = replace(
            training, matrix=resampled(training.matrix, resample_id, settings.seed)
        )
        model = sample.fit("TRUE", settings, side_by_side=MAX_CONCURRENT_FITS)
        ranked = _rank_and_select(members, model, policy)
        return ranked.selectExpr(f"{resample_id} AS resample", "*")

    member_window = "OVER (PARTITION BY member_id)"
    rankings = with_columns(
        union_all(map_concurrently(run.spark, fit_and_rank, resample_ids)),
        times_listed=f"INT(count_if(listed) {member_window})",
        cate_mean=f"avg(cate) {member_window}",
        cate_std=f"stddev_samp(cate) {member_window}",
    )
    rankings = run.write_table("rankings", rankings)
    sizes = aggregate(
        rankings, "resample", outreach_size="count_if(listed)", mean_cate="avg(cate)"
    )
    agreement = aggregate(
        rankings.filter("resample = 1"), "times_listed", members="count(*)"
    )
    run.report("resamples", sizes.orderBy("resample"))
    run.report("times_listed", agreement.orderBy("times_listed"))
    return rankings


def _require_both_classes(roster: DataFrame, resample_ids: range, seed: int) -> None:
    sampled_expr = array(
        f"any({times_drawn(resample_id, seed)} > 0)" for resample_id in resample_ids
    )
    classes = aggregate(
        roster.filter("churn IN (0, 1)"), "churn", is_drawn=sampled_expr
    ).collect()
    invalid_ids = [
        n
        for i, n in enumerate(resample_ids)
        if sum(row.is_drawn[i] for row in classes) < 2
    ]
    if invalid_ids:
        raise InputError(
            f"Resamples {invalid_ids} do not have both churners and non-churners"
        )


def _rank_and_select(
    members: DataFrame, model: ChurnModel, policy: TargetingPolicy
) -> DataFrame:
    scored = targeting.value_members(members, model, policy.weights)
    scored = project(scored, "member_id", *VALUE_COLUMNS)
    size = (
        targeting.outreach_sizes(scored, [policy.cost_per_member]).first().outreach_size
    )
    ranked = targeting.rank_by_uplift(scored)
    return project(ranked, *scored.columns, "rank", listed=f"rank <= {size}")
