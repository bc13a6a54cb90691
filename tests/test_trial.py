"""Tests for stratified randomization with an exact control share, using synthetic outcomes."""

import math
import random
from fractions import Fraction
from pathlib import Path

import pandas as pd
import pytest

from tests.comparison import (
    assert_documented_columns,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    run_sql,
)
from tests.samples import write_parquet
from upliftspark.cli import main
from upliftspark.config import TrialDesign
from upliftspark.operators.trial import assign_arms, label_trial, trial_effect
from upliftspark.plans.trial import OUTCOME_COLUMNS
from upliftspark.queries import targeting_sql
from upliftspark.queries.targeting import outreach_trial_plan
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.runs import current_run
from upliftspark.sources.schemas import LABELLED_INPUTS
from upliftspark.sources.tables import read_input


def ranked_members(spark, count: int):
    return spark.range(1, count + 1).selectExpr(
        "id * 7 AS member_id", "id AS rank", "0.1D AS cate"
    )


def assert_strata_and_shares(
    plan: pd.DataFrame, list_size: int, control_share: Fraction
) -> None:
    listed = plan[plan["rank"] <= list_size]
    unlisted = plan[plan["rank"] > list_size]
    assert (unlisted.arm == "unlisted").all() and unlisted.stratum.isna().all()
    assert (unlisted.contact_probability == 0).all()
    deciles = [math.ceil(Fraction(10 * rank, list_size)) for rank in listed["rank"]]
    assert listed.stratum.tolist() == deciles
    for _, stratum in listed.groupby("stratum"):
        num_controls = math.floor(len(stratum) * control_share + Fraction(1, 2))
        num_contacts = len(stratum) - num_controls
        assert (
            sorted(stratum.arm)
            == ["contact"] * num_contacts + ["control"] * num_controls
        )
        assert (stratum.contact_probability == num_contacts / len(stratum)).all()
    assert (plan.outreach == (plan.arm == "contact")).all()
    assert plan.contact_probability.sum() == pytest.approx(plan.outreach.sum())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_plan_matches_ranking_and_exports_only_contact_arm(spark, folder):
    input_folder = data_dir("sf0.01")
    result = outreach_trial_plan(spark, input_folder, output=folder)
    assert_documented_columns("outreach_trial_plan", result)
    ranking_sql = f"SELECT member_id, rank, cate FROM ({targeting_sql.RANKED_MEMBERS})"
    assert_matches_sql(
        result.select("member_id", "rank", "cate"), input_folder, ranking_sql
    )
    plan = result.toPandas().sort_values("rank")
    list_size = len(run_sql(input_folder, targeting_sql.OUTREACH_TARGETING))
    assert_strata_and_shares(plan, list_size, Fraction(1, 5))

    part_files = sorted(
        Path(current_run(spark, folder).path("contact_list")).glob("*.csv")
    )
    written = pd.concat(map(pd.read_csv, part_files))
    assert written.member_id.tolist() == plan.member_id[plan.arm == "contact"].tolist()


@pytest.mark.parametrize(
    ("list_size", "share"),
    [(0, "1/5"), (1, "1/5"), (27, "1/5"), (50, "1/2"), (60, "1")],
)
def test_assigns_arms_for_short_lists_and_custom_control_shares(
    spark, list_size, share
):
    design = TrialDesign(control_share=float(Fraction(share)))
    plan = assign_arms(ranked_members(spark, 60), list_size, design).toPandas()
    assert len(plan) == 60
    assert_strata_and_shares(plan, list_size, Fraction(share))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_control_assignment_depends_on_seed_not_partitioning_or_rank(spark):
    def get_control_ranks(members, seed: int = 42) -> set[int]:
        plan = assign_arms(members, 10_000, TrialDesign(seed=seed))
        return {row.rank for row in plan.where("arm = 'control'").collect()}

    members = ranked_members(spark, 10_000)
    control_ranks = get_control_ranks(members)
    assert control_ranks == get_control_ranks(members.repartition(3))
    assert len(control_ranks & get_control_ranks(members, seed=7)) == pytest.approx(
        400, abs=70
    )
    assert sum(rank % 1_000 < 500 for rank in control_ranks) == pytest.approx(
        1_000, abs=80
    )
    assert sum(rank + 5 in control_ranks for rank in control_ranks) == pytest.approx(
        400, abs=70
    )


def test_confidence_interval_contains_true_effect(spark):
    plan = assign_arms(ranked_members(spark, 21_000), 20_000)
    rng = random.Random(1)
    members = plan.toPandas().sort_values("rank")
    members["churn"] = [
        int(rng.random() < 0.4 - 0.1 * treated) for treated in members.outreach
    ]
    rows = members[["member_id", "churn"]].to_numpy().tolist()
    outcomes = create_small_dataframe(
        spark, [*rows, *rows[:9], (7, None)], "member_id long, churn int"
    )
    *strata, overall = sorted(
        trial_effect(label_trial(plan, outcomes)).collect(),
        key=lambda row: row.stratum or 11,
    )

    churn_rates = members.pivot_table("churn", "stratum", "arm")
    measured_effects = [(row.stratum, row.measured_effect) for row in strata]
    assert_same_rows(
        measured_effects, (churn_rates.control - churn_rates.contact).items()
    )
    assert overall.members == 20_000 and overall.ci_low < 0.1 < overall.ci_high
    assert overall.std_error == pytest.approx(
        (0.24 / 4_000 + 0.21 / 16_000) ** 0.5, rel=0.03
    )


def test_cli_plans_trial_and_publishes_training_labels(
    spark, planted, tmp_path, folder
):
    plan_folder = str(tmp_path / "plan")
    outcomes = tmp_path / "outcomes.parquet"
    main(
        ["trial", "--input", planted, "--output", plan_folder, "--control-share", "0.5"]
    )
    plan = current_run(spark, plan_folder).read_table("assignment").toPandas()
    assert_strata_and_shares(plan, int(plan.stratum.count()), Fraction(1, 2))

    write_parquet(
        outcomes, OUTCOME_COLUMNS, zip(plan.member_id, 1 - plan.outreach, strict=True)
    )
    main(
        [
            "measure",
            "--plan",
            plan_folder,
            "--outcomes",
            str(outcomes),
            "--output",
            folder,
        ]
    )
    run = current_run(spark, folder)
    assert run.read_report("trial_effect")[0]["measured_effect"] == 1
    assert read_input(spark, run.folder, LABELLED_INPUTS.roster).count() == 300
