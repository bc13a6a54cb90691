"""Compare estimates and model fits that have no SQL equivalent with brute-force implementations."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparison import assert_documented_columns, data_dir, run_sql
from tests.samples import END, write_data
from upliftspark.models.loading import load_model
from upliftspark.models.propensity import RIDGE_PENALTY, get_propensity_inputs
from upliftspark.operators.sketches import bounded_auc
from upliftspark.queries import evaluation, monitoring, uplift
from upliftspark.queries.evaluation_sql import CHURN_SCORES
from upliftspark.queries.features_sql import TRAINING_FEATURE_MATRIX
from upliftspark.queries.targeting_sql import RANKED_MEMBERS
from upliftspark.queries.uplift_sql import LABELLED_EFFECTS
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.runs import current_run


@pytest.fixture(params=["given", "planted"])
def tables(request, planted) -> str:
    return planted if request.param == "planted" else data_dir("sf0.01")


def compute_exact_result(tables: str, sql: str) -> pd.DataFrame:
    return run_sql(tables, sql).to_pandas()


@pytest.mark.parametrize(
    "query",
    [
        evaluation.calibrated_churn_scores,
        evaluation.permutation_importance,
        monitoring.approx_active_members,
        monitoring.approx_effect_quantiles,
        monitoring.approx_heavy_members,
        monitoring.approx_roc_auc,
        uplift.bootstrap_uplift_interval,
        uplift.outreach_propensity,
    ],
)
def test_estimates_have_documented_columns(spark, planted, query):
    assert_documented_columns(query.__name__, query(spark, planted))


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    members = compute_exact_result(tables, RANKED_MEMBERS)
    estimates = monitoring.approx_effect_quantiles(spark, tables).collect()
    assert len(estimates) == 21
    for measure, percentile, count, estimate in estimates:
        sorted_values = sorted(members[measure])
        min_rank = max(math.floor((percentile / 100 - 0.001) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.001) * count), count)
        assert count == len(sorted_values)
        assert (
            sorted_values[min_rank - 1] - 1e-12
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-12
        )


def assert_bounds_hold(estimate, members: pd.DataFrame) -> None:
    exact_auc = brute_force.auc(members)
    assert estimate[:2] == (sum(members.churn), sum(1 - members.churn))
    assert estimate.auc_low <= exact_auc <= estimate.auc_high
    assert estimate.auc_low <= estimate.auc_estimate <= estimate.auc_high
    assert estimate.auc_high - estimate.auc_low < 0.004


def test_auc_bounds_contain_exact_auc(spark, tables):
    assert_bounds_hold(
        monitoring.approx_roc_auc(spark, tables).first(),
        compute_exact_result(tables, CHURN_SCORES),
    )


def test_auc_bounds_stay_tight_for_nearly_identical_scores(spark):
    rng = np.random.default_rng(4)
    churn = rng.integers(0, 2, 6000)
    scores = 0.3 + 1e-12 * (rng.normal(size=6000) + churn)
    members = pd.DataFrame(
        {"churn": churn, "churn_prob": np.where(scores < 0.3, 0.3, scores)}
    )
    scored_df = create_small_dataframe(
        spark, members.itertuples(index=False), "churn int, churn_prob double"
    )
    assert_bounds_hold(bounded_auc(scored_df).first(), members)
    assert bounded_auc(scored_df.where("churn = 0")).first()[2:] == (None, None, None)


def test_approx_active_members_are_close_to_exact_distinct_counts(spark, tables):
    all_events = compute_exact_result(
        tables,
        """SELECT member_id, ts::DATE AS date, source
           FROM (SELECT member_id, ts, 'app' AS source FROM app_usage
                 UNION ALL SELECT member_id, ts, 'web' FROM web_visits)
           WHERE member_id IS NOT NULL AND ts IS NOT NULL""",
    )
    events_by_channel = dict(list(all_events.groupby("source"))) | {"any": all_events}
    estimates = monitoring.approx_active_members(spark, tables).collect()
    assert len(estimates) == sum(
        events.date.nunique() for events in events_by_channel.values()
    )
    for channel, date, row_count, daily_active, weekly_active in estimates:
        events = events_by_channel[channel]
        day_events = events[events.date == date]
        week_events = events[events.date.between(date - timedelta(6), date)]
        assert row_count == len(day_events)
        assert daily_active == pytest.approx(day_events.member_id.nunique(), rel=0.03)
        assert weekly_active == pytest.approx(week_events.member_id.nunique(), rel=0.03)


def test_heavy_hitters_match_members_meeting_frequency_threshold(spark, tables):
    expected = set()
    for table in ("app_usage", "claims", "web_visits"):
        ids = compute_exact_result(
            tables, f"SELECT member_id FROM {table} WHERE member_id IS NOT NULL"
        ).member_id
        counts = ids.value_counts().items()
        expected |= {
            (table, member_id, len(ids), n)
            for member_id, n in counts
            if 1000 * n >= len(ids)
        }
    assert set(monitoring.approx_heavy_members(spark, tables).collect()) == expected


def test_bootstrap_matches_member_level_resampling(spark, tables):
    members = compute_exact_result(tables, LABELLED_EFFECTS)
    members["quintile"] = np.ceil(5 * members["rank"] / len(members))
    rng = np.random.default_rng(9)
    intervals = sorted(uplift.bootstrap_uplift_interval(spark, tables).collect())
    assert [row.quintile for row in intervals] == [1, 2, 3, 4, 5]
    for row in intervals:
        quintile_members = members[members.quintile == row.quintile]
        controls, contacted = (
            quintile_members.churn[quintile_members.outreach == arm].to_numpy()
            for arm in (0, 1)
        )
        rates = [
            rng.choice(arm, (4000, len(arm))).mean(axis=1)
            for arm in (controls, contacted)
        ]
        uplifts = rates[0] - rates[1]
        assert (row.contacted, row.controls) == (len(contacted), len(controls))
        assert row.observed_uplift == pytest.approx(controls.mean() - contacted.mean())
        assert row.std_error == pytest.approx(uplifts.std(), rel=0.15)
        expected_bounds = pytest.approx(
            np.percentile(uplifts, [2.5, 97.5]), abs=uplifts.std() / 2
        )
        assert [row.ci_low, row.ci_high] == expected_bounds


def test_permutation_importance_is_close_to_all_pairs_mean(spark, tables):
    members = compute_exact_result(tables, TRAINING_FEATURE_MATRIX)
    model = load_model(spark, f"{tables}/model_leaves.parquet")

    def log_losses(rows: pd.DataFrame) -> np.ndarray:
        score = brute_force.probability(brute_force.log_odds(model.trees, rows))
        return -np.log(np.where(rows.churn == 1, score, 1 - score))

    baseline_losses = log_losses(members)
    thresholds = model.thresholds()
    estimates = evaluation.permutation_importance(spark, tables).collect()
    assert [row.feature for row in estimates] == list(model.inputs)
    for feature, base_loss, loss_increase in estimates:
        bin_ids = np.searchsorted(
            thresholds.get(feature, []), members[feature], side="right"
        )
        bins = members[feature].groupby(bin_ids).agg(["first", "count"])
        loss_deltas = np.array(
            [
                log_losses(members.assign(**{feature: v})) - baseline_losses
                for v in bins["first"]
            ]
        )
        mean = np.average(loss_deltas.mean(axis=1), weights=bins["count"])
        variance = np.average(
            ((loss_deltas - mean) ** 2).mean(axis=1), weights=bins["count"]
        )
        assert base_loss == pytest.approx(baseline_losses.mean())
        assert abs(loss_increase - mean) <= 4 * math.sqrt(
            variance / len(members)
        ), feature


def test_calibration_matches_isotonic_regression(
    spark, planted, folder, as_on_a_cluster
):
    members = evaluation.calibrated_churn_scores(
        spark, planted, output=folder
    ).toPandas()
    expected = brute_force.fit_isotonic(members)[members.churn_prob].to_numpy()
    assert len(members) == 1200
    assert members.calibrated_prob.to_numpy() == pytest.approx(expected, abs=1e-12)

    calibration_df = (
        current_run(spark, folder)
        .read_table("calibration_points")
        .orderBy("churn_prob")
    )
    assert np.interp(
        members.churn_prob, *calibration_df.toPandas().to_numpy().T
    ) == pytest.approx(expected)


def test_propensity_matches_ridge_logistic_regression(spark, tables, folder):
    members = compute_exact_result(tables, TRAINING_FEATURE_MATRIX).sort_values(
        "member_id"
    )
    features = members.assign(tenure_years=members.days_since_signup / 365)[
        get_propensity_inputs()
    ]
    outreach = members.outreach.to_numpy()
    expected = brute_force.fit_ridge_logistic(
        features.to_numpy(), outreach, RIDGE_PENALTY
    )
    weights = 1 / np.where(outreach == 1, expected, 1 - expected)

    propensity_df = uplift.outreach_propensity(spark, tables, output=folder)
    actual = propensity_df.orderBy("member_id").toPandas()
    assert actual.propensity.to_numpy() == pytest.approx(expected, abs=1e-9)
    assert actual.weight.to_numpy() == pytest.approx(weights, abs=1e-8)

    (rates,) = current_run(spark, folder).read_report("weighted_churn_rates")
    control_rate, contacted_rate = (
        np.average(members.churn, weights=weights * (outreach == arm)) for arm in (0, 1)
    )
    assert rates["weighted_uplift"] == pytest.approx(control_rate - contacted_rate)


def test_treatment_only_population_has_propensity_one_and_null_uplift(spark, tmp_path):
    population = [[(1, END, 0, 1), (2, None, 1, 1)], [], [], []]
    tables = write_data(tmp_path, population, population)
    assert set(uplift.outreach_propensity(spark, tables).collect()) == {
        (1, 1, 1, 1),
        (2, 1, 1, 1),
    }
    intervals = set(uplift.bootstrap_uplift_interval(spark, tables).collect())
    assert intervals == {
        (quintile, 1, 0, None, None, None, None) for quintile in (3, 5)
    }
