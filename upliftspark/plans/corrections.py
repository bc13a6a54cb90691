"""Bias correction jobs: score calibration and propensity weighting for non-random outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.functions.sql import project
from upliftspark.models import calibration, propensity
from upliftspark.runtime import materialize, create_small_dataframe
from upliftspark.sources.runs import Run


def calibrate_scores(scored: DataFrame, run: Run) -> DataFrame:
    """Return each member's score and calibrated probability.

    The calibration is saved both as a model and as a table.
    """
    members = materialize(project(scored, "member_id", "churn", "churn_prob"))
    calibrator = calibration.fit_calibration(members)
    calibrator.write().session(run.spark).save(run.path("calibration"))
    run.write_table(
        "calibration_points", calibration.calibration_points(run.spark, calibrator)
    )
    return calibrator.transform(members)


def weigh_by_propensity(
    roster: DataFrame, claims: DataFrame, run: Run, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return each member's outreach propensity score and weight.

    Also reports the model coefficients and the propensity-weighted uplift.
    """
    members = materialize(propensity.build_propensity_matrix(roster, claims, rules))
    model = propensity.fit_propensity(members, rules)
    weighted = model.with_weights(members)
    terms = {"intercept": model.intercept, **model.coefficients}
    run.report(
        "coefficients",
        create_small_dataframe(run.spark, terms.items(), "term string, value double"),
    )
    run.report("weighted_churn_rates", propensity.weighted_churn_rates(weighted))
    return project(weighted, "member_id", "outreach", "propensity", "weight")
