"""Trial jobs that plan a campaign with a control group and evaluate it once churn is observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    DEFAULT_TRIAL,
    FeatureRules,
    TargetingPolicy,
    TrialDesign,
)
from upliftspark.errors import InputError
from upliftspark.features.matrix import feature_matrix
from upliftspark.functions.sql import aggregate
from upliftspark.models.loading import load_model
from upliftspark.operators import targeting
from upliftspark.operators.trial import CONTACT, assign_arms, label_trial, trial_effect
from upliftspark.plans.ingest import InputFormat, open_population
from upliftspark.runtime import run_concurrently
from upliftspark.sources.runs import current_run, publish
from upliftspark.sources.schemas import LABELLED_INPUTS, MEMBER_COLUMNS, SCORING_INPUTS

ASSIGNMENT_TABLE = "assignment"
CONTACTS_FOLDER = "contact_list"
CONTACT_COLUMNS = {
    "member_id": "bigint",
    "rank": "bigint",
    "cate": "double",
    "stratum": "int",
}
OUTCOME_COLUMNS = {"member_id": "bigint", "churn": "int"}


def plan_trial(
    spark: SparkSession,
    input_folder: str,
    model_path: str,
    output_folder: str,
    design: TrialDesign = DEFAULT_TRIAL,
    rules: FeatureRules = DEFAULT_RULES,
    policy: TargetingPolicy = DEFAULT_POLICY,
    input_format: InputFormat = "auto",
) -> DataFrame:
    """Publish treatment and control assignments and return the roster with each member's arm.

    The CSV for the call team contains only the members to contact, in rank order. Members are not
    re-ranked after controls are removed, so the ranks have gaps.
    """
    with publish(spark, output_folder) as run:
        model = load_model(spark, model_path, rules)
        population = open_population(input_folder, SCORING_INPUTS, run, input_format)
        matrix = feature_matrix(population, rules, keep=["signup_date"])
        scored = targeting.value_members(
            matrix, model, policy.weights, keep=["signup_date"]
        )
        scored = scored.select(*MEMBER_COLUMNS, "cate", "weighted_uplift")
        sizes = targeting.outreach_sizes(scored, [policy.cost_per_member])
        ranked, (knee,) = run_concurrently(
            spark,
            lambda: targeting.rank_by_uplift(scored).drop("group_size"),
            lambda: run.report("outreach_size", sizes),
        )
        assigned = assign_arms(ranked, knee.outreach_size, design)
        assigned = run.write_table(ASSIGNMENT_TABLE, assigned)
        contacts = (
            assigned.filter(f"arm = '{CONTACT}'")
            .select(*CONTACT_COLUMNS)
            .orderBy("rank")
        )
        arms = aggregate(
            assigned, "stratum", "arm", members="count(*)", mean_cate="avg(cate)"
        )
        run_concurrently(
            spark,
            lambda: run.write_csv(CONTACTS_FOLDER, contacts),
            lambda: run.report("arms", arms.orderBy("stratum", "arm")),
        )
        return assigned


def evaluate_trial(
    outcomes: DataFrame, plan_folder: str, output_folder: str
) -> DataFrame:
    """Publish a planned trial's treatment effect, given the ``churn`` outcome per ``member_id``.

    Also writes the labelled roster under the table name that the training job reads.
    """
    spark = outcomes.sparkSession
    plan = current_run(spark, plan_folder)
    if plan is None:
        raise InputError(f"No trial has been planned under {plan_folder}")
    with publish(spark, output_folder) as run:
        labelled = label_trial(plan.read_table(ASSIGNMENT_TABLE), outcomes)
        effect = trial_effect(
            run.write_table(LABELLED_INPUTS.roster.table, labelled)
        ).orderBy("stratum")
        run.report("trial_effect", effect)
        return effect
