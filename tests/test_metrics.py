"""Tests for classification metrics and treatment effect statistics against hand-computed values."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from upliftspark.operators import effects, metrics
from upliftspark.runtime import create_small_dataframe


@pytest.fixture
def scored(spark):
    records = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)]
    members_df = create_small_dataframe(spark, records, "churn_prob double, churn int")
    return members_df.selectExpr(
        "*", "1 AS outreach", f"{effects.PREDICTED_CHURN} AS predicted_churn"
    )


def test_auc_counts_ties_as_half_and_includes_empty_arm(scored, as_on_a_cluster):
    assert_same_rows(
        metrics.roc_auc_by_arm(scored),
        [("all", 3, 3, 5 / 6), ("contacted", 3, 3, 5 / 6), ("control", 0, 0, None)],
    )


def test_curves_have_one_point_per_distinct_score(scored, as_on_a_cluster):
    sweep = metrics.threshold_sweep(scored)
    points = [(0, None), (1, 0.9), (2, 0.8), (3, 0.5), (4, 0.3), (5, 0.1)]
    fpr_tpr = [(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1), (2 / 3, 1), (1, 1)]
    recall_precision = [
        (0, 1),
        (1 / 3, 1),
        (2 / 3, 2 / 3),
        (1, 3 / 4),
        (1, 3 / 5),
        (1, 1 / 2),
    ]
    assert_same_rows(metrics.roc_curve(sweep), map(tuple.__add__, points, fpr_tpr))
    assert_same_rows(
        metrics.precision_recall_curve(sweep),
        map(tuple.__add__, points, recall_precision),
    )


def test_score_at_decision_threshold_predicts_no_churn(scored):
    assert_same_rows(
        metrics.class_report(scored),
        [
            ("non_churn", 2 / 3, 2 / 3, 2 / 3, 3),
            ("churn", 2 / 3, 2 / 3, 2 / 3, 3),
            ("accuracy", None, None, 2 / 3, 6),
            ("macro_avg", 2 / 3, 2 / 3, 2 / 3, 6),
            ("weighted_avg", 2 / 3, 2 / 3, 2 / 3, 6),
        ],
    )


@pytest.mark.parametrize("points", [[step / 10 for step in range(-7, 44)], [2.0, 2.0]])
def test_histogram_matches_numpy_at_bin_edges(spark, points):
    members_df = create_small_dataframe(
        spark, [(value,) for value in points], "cate_percentage_points double"
    )
    counts, edges = np.histogram(points, bins=50)
    assert_same_rows(
        effects.effect_histogram(members_df).drop("overall_mean"),
        zip(range(1, 51), edges[:-1], edges[1:], counts, strict=True),
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([4.0, -1.0, 0.0], (3, 1.0, 0.0, 1 / 3)),
        ([9.0, 1.0, 2.0, 0.0], (4, 3.0, 1.5, 3 / 4)),
    ],
)
def test_effect_summary_computes_exact_median(spark, values, expected):
    members_df = create_small_dataframe(
        spark, enumerate(values), "member_id bigint, cate double"
    )
    assert_same_rows(effects.effect_summary(members_df), [expected])
