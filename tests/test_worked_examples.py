"""Hand-computed edge cases covering ties, empty treatment arms and division by zero."""

import math
from fractions import Fraction

import pytest

from tests.comparison import assert_same_rows
from tests.samples import make_tree
from upliftspark.features.matrix import get_feature_names, get_model_inputs
from upliftspark.functions.sql import with_columns
from upliftspark.models import inspection
from upliftspark.models.ensemble import Leaf, TreeEnsemble
from upliftspark.operators import (
    feature_stats,
    list_review,
    metrics,
    observed,
    quality,
    targeting,
)
from upliftspark.runtime import create_small_dataframe

LN3 = math.log(3)


def test_qini_curve(spark):
    """Members 2 and 3 tie on CATE, and the top quartile has no control members."""
    members = [(1, 0.4, 1, 0), (3, 0.2, 1, 1), (2, 0.2, 0, 1), (4, 0.0, 0, 0)]
    curve = observed.qini_curve(
        create_small_dataframe(
            spark, members, "member_id long, cate double, outreach int, churn int"
        )
    )
    quartiles = [
        (1, 0, 0, 0, 0.4, None, None),
        (1, 1, 0, 1, 0.3, 1.0, 1.0),
        (2, 1, 1, 1, 0.8 / 3, 0.5, 1.0),
        (2, 2, 1, 1, 0.2, 0.0, 0.0),
    ]
    assert_same_rows(
        curve, [(percent + 1, *quartiles[percent // 25]) for percent in range(100)]
    )


@pytest.mark.parametrize(
    ("uplifts", "expected"),
    [
        ([1.0, 3.0, 1.0, 0.0], [(0, 1.0, 0.25), (1, 3.0, 0.75)]),
        ([0.0, 0.0], [(0, 0.0, None)]),
    ],
)
def test_budget_list_rounds_up_and_breaks_ties_by_id(spark, uplifts, expected):
    members = create_small_dataframe(
        spark, enumerate(uplifts), "member_id long, weighted_uplift double"
    )
    assert_same_rows(targeting.build_budget_list(members, Fraction(1, 3)), expected)


@pytest.fixture
def valued(spark):
    """Members with uplifts 1, 3/4, 1/16, 0 and 0. The knee is at rank 2; three tie on risk."""
    return create_small_dataframe(
        spark,
        [
            (5, 0.5, 1.0, 1, 0.0, 0.0, 1.0, "new"),
            (4, 1.0, 0.5, 0, 1.0, 0.0, 0.75, "new"),
            (3, 0.0625, 1.0, 0, 0.0, 1.0, 0.0625, "new"),
            (2, 0.75, 1.0, 0, 0.0, 0.0, 0.0, "old"),
            (1, 0.0, 0.5, 0, 0.0, 0.0, 0.0, "old"),
        ],
        "member_id long, cate double, churn_prob_no_outreach double, has_priority_condition int,"
        " health_content_pct double, tenure_norm double, weighted_uplift double, band string",
    )


def test_compares_weighted_uplift_cate_and_risk_strategies(valued):
    assert_same_rows(
        list_review.compare_strategies(valued),
        [
            ("weighted_uplift", 2, 1.5, 1.75, 0.75, 2),
            ("cate", 2, 1.75, 0.75, 0.75, 1),
            ("churn_prob_no_outreach", 2, 0.8125, 0.0625, 1.0, 0),
        ],
    )


def test_weight_sensitivity(valued):
    """Zeroing a large uplift leaves 1/16 as the only gain after rank 1, so it is selected."""
    assert_same_rows(
        list_review.weight_sensitivity(valued),
        [
            ("default", True, 2, 2, 1.5),
            ("no_condition", True, 2, 1, 1.0625),
            ("no_content", True, 2, 1, 0.5625),
            ("no_tenure", True, 2, 2, 1.5),
        ],
    )


def test_list_profile(valued):
    assert_same_rows(
        list_review.list_profile(valued, ["band"]),
        [("new", 3, 2, 2 / 3, 1.5625 / 3, 2.5 / 3), ("old", 2, 0, 0.0, 0.375, 0.75)],
    )


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(spark):
    scores = [(0, 0.0, 0), (0, 0.5, 1), (0, 0.59, 0), (0, 0.9, 0), (0, 1.0, 1)]
    scored = create_small_dataframe(
        spark, scores, "outreach int, churn_prob double, churn int"
    )
    assert_same_rows(
        metrics.calibration_table(scored),
        [(0, 0, 1, 0, 0.0, 0.0), (0, 5, 2, 1, 0.545, 0.5), (0, 9, 2, 1, 0.95, 0.5)],
    )


@pytest.fixture
def pair(spark):
    """A churned member with claims and a retained member without. All other features are 0."""
    members = create_small_dataframe(
        spark, [(1, 1), (2, 0)], "member_id long, churn int"
    )
    inputs = dict.fromkeys([*get_feature_names(), "outreach"], "0") | {
        "total_claims": "5 * churn"
    }
    return with_columns(members, **inputs)


def test_best_iteration_prefers_fewer_trees_on_tied_loss(pair):
    trees = {
        1: make_tree("total_claims", 1.0, -LN3, LN3),
        2: [Leaf((), 0.0)],
        3: [Leaf((), LN3)],
    }
    losses = inspection.loss_by_tree_count(
        pair, TreeEnsemble(trees, get_model_inputs())
    )
    min_loss = -math.log(3 / 4)
    shifted_loss = -(math.log(9 / 10) + math.log(1 / 2)) / 2
    assert_same_rows(
        losses, [(1, min_loss, True), (2, min_loss, False), (3, shifted_loss, False)]
    )


def test_all_scores_tie_when_only_predictive_log_is_missing(pair):
    model = TreeEnsemble(
        {1: make_tree("total_claims", 1.0, -LN3, LN3)}, get_model_inputs()
    )
    unaffected_rows = [
        (log, 1.0, 0.5, 0) for log in ("none", "app_usage", "web_visits")
    ]
    impact = inspection.missing_log_impact(pair, model)
    assert_same_rows(impact, [*unaffected_rows, ("claims", 0.5, 0.25, 1)])


def test_feature_drift_handles_ties_and_empty_population(spark):
    labelled = create_small_dataframe(
        spark, [(1, 7), (1, 7), (2, 7), (4, 7)], "a int, b int"
    )
    scoring = create_small_dataframe(spark, [(1, 7), (5, 7)], "a int, b int")
    assert_same_rows(
        feature_stats.feature_drift(labelled, scoring, ["a", "b"]),
        [("a", 2.0, 3.0, 0.5), ("b", 7.0, 7.0, 0.0)],
    )
    drift = feature_stats.feature_drift(labelled, scoring.limit(0), ["a"])
    assert_same_rows(drift, [("a", 2.0, None, None)])


def test_covariate_balance_handles_constant_feature_and_empty_control_arm(spark):
    members = [(1, 4, 7), (1, 6, 7), (0, 1, 7), (0, 3, 7)]
    matrix = create_small_dataframe(spark, members, "outreach int, a int, b int")
    assert_same_rows(
        feature_stats.covariate_balance(matrix, ["a", "b"]),
        [("a", 5.0, 2.0, 3.0), ("b", 7.0, 7.0, None)],
    )
    single_arm_balance = feature_stats.covariate_balance(
        matrix.filter("outreach = 1"), ["a"]
    )
    assert_same_rows(single_arm_balance, [("a", 5.0, None, None)])


def test_quality_report_duplicate_check_is_null_safe_and_case_sensitive(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (1, ""),
        (1, None),
        (None, None),
        (None, None),
    ]
    df = create_small_dataframe(spark, rows, "id int, note string")
    report = quality.quality_report({"notes": df, "empty": df.limit(0)})
    assert_same_rows(report, [("notes", 8, 2, 5, 3), ("empty", 0, 2, 0, 0)])
