"""Tests for budget-constrained outreach lists."""

from fractions import Fraction
from pathlib import Path

import pandas as pd
import pytest

from tests.comparison import assert_same_rows, run_sql
from upliftspark.cli import main
from upliftspark.config import Budget
from upliftspark.operators.targeting import (
    LIST_COLUMNS,
    budget_review,
    select_top_members,
)
from upliftspark.plans.targeting import CALL_SHEET_FOLDER, LIST_FOLDER, run_shortlist
from upliftspark.queries import targeting_sql
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.runs import Run, current_run


def read_csv_output(run: Run, name: str) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(Path(run.path(name)).glob("*.csv"))))


@pytest.mark.parametrize(
    ("budget", "population", "places"),
    [
        (Budget(members=500), 10_000, 500),
        (Budget(members=500), 300, 300),
        (Budget(members=0), 300, 0),
        (Budget(share=0.07), 100, 7),
        (Budget(share=Fraction(1, 7)), 600, 86),
        (Budget(share=0), 300, 0),
        (Budget(20, 0.1), 300, 20),
        (Budget(40, 0.1), 300, 30),
        (Budget(40, 0.1), 0, 0),
    ],
)
def test_budget_applies_stricter_limit_and_computes_share_exactly(
    budget, population, places
):
    assert budget.places(population) == places


@pytest.mark.parametrize("options", [[], ["--members", "-1"], ["--share", "1.5"]])
def test_cli_rejects_missing_or_invalid_budget(folder, options):
    with pytest.raises(SystemExit, match="2"):
        main(["shortlist", "--input", "anywhere", "--output", folder, *options])
    assert not Path(folder).exists()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_cli_publishes_top_members_in_rank_order(spark, planted, folder):
    options = ["--members", "100", "--share", "0.15", "--cost-per-member", "0.01"]
    main(["shortlist", "--input", planted, "--output", folder, *options])
    ranked_pdf = run_sql(
        planted, f"{targeting_sql.RANKED_MEMBERS} ORDER BY rank"
    ).to_pandas()
    top_pdf = ranked_pdf[:45]
    run = current_run(spark, folder)

    shortlist_pdf = read_csv_output(run, LIST_FOLDER)
    call_sheet_pdf = read_csv_output(run, CALL_SHEET_FOLDER)
    assert list(shortlist_pdf.columns) == list(LIST_COLUMNS)
    assert (
        shortlist_pdf.member_id.tolist()
        == call_sheet_pdf.member_id.tolist()
        == top_pdf.member_id.tolist()
    )
    assert call_sheet_pdf["rank"].tolist() == list(range(1, 46))
    assert call_sheet_pdf.treatment_effect.tolist() == pytest.approx(
        top_pdf.cate.tolist()
    )
    assert call_sheet_pdf.churn_risk_baseline.tolist() == pytest.approx(
        top_pdf.churn_prob_no_outreach.tolist()
    )

    (review,) = run.read_report("budget_review")
    assert review["net_value"] == pytest.approx((top_pdf.weighted_uplift - 0.01).sum())
    assert (
        review["profitable_left_out"] == (ranked_pdf.weighted_uplift[45:] > 0.01).sum()
    )


def test_zero_budget_publishes_empty_list(spark, planted, folder):
    shortlist_df = run_shortlist(
        spark, planted, f"{planted}/model_leaves.parquet", folder, Budget(0)
    )
    assert shortlist_df.count() == 0 and shortlist_df.dtypes == list(
        LIST_COLUMNS.items()
    )


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (0, (6, 0, None, 0.0, 7.0, 4, 0, 0)),
        (2, (6, 2, 2.0, 5.0, 7.0, 2, 0, 2)),
        (9, (6, 6, -3.0, 3.0, 7.0, 0, 2, 0)),
    ],
)
def test_budget_review_reports_missed_value_and_unprofitable_selections(
    spark, count, expected
):
    uplifts = enumerate([2.0, 5.0, 2.0, -3.0, 1.0, 2.0])
    member_values_df = create_small_dataframe(
        spark, uplifts, "member_id bigint, weighted_uplift double"
    )
    assert_same_rows(
        budget_review(
            member_values_df, select_top_members(member_values_df, count), 1.0
        ),
        [expected],
    )
