"""Targeting jobs that select members for outreach, up to the knee point or within a budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    Budget,
    FeatureRules,
    TargetingPolicy,
)
from upliftspark.features.matrix import feature_matrix
from upliftspark.functions.sql import literal, project, with_columns
from upliftspark.models.loading import load_model
from upliftspark.operators import targeting
from upliftspark.operators.effects import effect_summary
from upliftspark.plans.ingest import InputFormat, open_population
from upliftspark.runtime import run_concurrently
from upliftspark.sources.runs import Run, publish
from upliftspark.sources.schemas import SCORING_INPUTS, to_ddl

LIST_FOLDER = "outreach_list"
CALL_SHEET_FOLDER = "call_sheet"


def read_outreach_list(run: Run) -> DataFrame:
    return run.read_csv(LIST_FOLDER, to_ddl(targeting.LIST_COLUMNS))


def write_outreach_list(
    scored: DataFrame, cost_per_member: float, run: Run
) -> DataFrame:
    """Rank scored members, write those up to the knee point to CSV, and read the list back.

    Also writes the full cumulative uplift curve with the knee flagged, and reports the effects and
    list size. Members are shuffled only once, which leaves them in rank order for all outputs.
    """
    run_concurrently(
        run.spark,
        lambda: _write_list_and_curve(scored, cost_per_member, run),
        lambda: run.report("scoring_effect_summary", effect_summary(scored)),
    )
    return read_outreach_list(run)


def _write_list_and_curve(scored: DataFrame, cost_per_member: float, run: Run) -> None:
    costs = [cost_per_member]
    ranked, (knee,) = run_concurrently(
        run.spark,
        lambda: targeting.accumulate_uplift(scored),
        lambda: run.report("outreach_size", targeting.outreach_sizes(scored, costs)),
    )
    curve = with_columns(
        targeting.net_value_curve(ranked, costs),
        is_knee=f"{literal(knee.knee_found)} AND rank = {knee.outreach_size}",
    )
    selected = project(
        ranked.filter(f"rank <= {knee.outreach_size}"), *targeting.LIST_COLUMNS
    )
    run_concurrently(
        run.spark,
        lambda: run.write_table("uplift_curve", curve),
        lambda: run.write_csv(LIST_FOLDER, selected),
    )


def run_targeting(
    spark: SparkSession,
    input_folder: str,
    model_path: str,
    output_folder: str,
    rules: FeatureRules = DEFAULT_RULES,
    policy: TargetingPolicy = DEFAULT_POLICY,
    input_format: InputFormat = "auto",
) -> DataFrame:
    """Score the scoring population with a stored model and publish its outreach list.

    ``rules`` sets the observation end date and ``policy`` sets the cost per member.
    """
    with publish(spark, output_folder) as run:
        model = load_model(spark, model_path, rules)
        population = open_population(input_folder, SCORING_INPUTS, run, input_format)
        scored = targeting.value_members(
            feature_matrix(population, rules), model, policy.weights
        )
        return write_outreach_list(scored, policy.cost_per_member, run)


def run_shortlist(
    spark: SparkSession,
    input_folder: str,
    model_path: str,
    output_folder: str,
    budget: Budget,
    rules: FeatureRules = DEFAULT_RULES,
    policy: TargetingPolicy = DEFAULT_POLICY,
    input_format: InputFormat = "auto",
) -> DataFrame:
    """Publish and return an outreach list sized by ``budget``.

    The list uses the same folder and schema as ``run_targeting``. Also writes a call sheet and a
    report on what the budget excludes. No uplift curve is built, which avoids a global sort.
    """
    with publish(spark, output_folder) as run:
        model = load_model(spark, model_path, rules)
        population = open_population(input_folder, SCORING_INPUTS, run, input_format)
        scored = targeting.value_members(
            feature_matrix(population, rules), model, policy.weights
        )
        member_count = scored.count()
        selected = targeting.select_top_members(
            scored, budget.places(member_count), member_count
        )
        review = targeting.budget_review(scored, selected, policy.cost_per_member)
        run_concurrently(
            spark,
            lambda: run.write_csv(
                LIST_FOLDER, project(selected, *targeting.LIST_COLUMNS)
            ),
            lambda: run.write_csv(CALL_SHEET_FOLDER, targeting.call_sheet(selected)),
            lambda: run.report("budget_review", review),
        )
        return read_outreach_list(run)
