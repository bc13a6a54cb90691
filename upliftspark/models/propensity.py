"""Outreach propensity model and inverse propensity weights to correct for selection bias."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.errors import ModelError
from upliftspark.features.claims import build_condition_features
from upliftspark.features.matrix import join_feature_blocks
from upliftspark.features.tenure import with_tenure
from upliftspark.functions.numeric import log_loss, sigmoid
from upliftspark.functions.sql import aggregate, array, literal, project, with_columns
from upliftspark.runtime import materialize

# The fit minimises the mean log loss plus this multiple of the sum of squared coefficients.
RIDGE_PENALTY = 0.0005

# Newton's method converges quadratically, so updates after a step this small are negligible.
CONVERGENCE_TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100
# A step is halved if it raises the objective by more than this allowance for rounding error.
OBJECTIVE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PropensityModel:
    """A logistic model of outreach. The intercept is infinite if all or none were contacted."""

    intercept: float
    coefficients: Mapping[str, float]

    def log_odds(self) -> str:
        terms = (
            f"{literal(value)} * {name}" for name, value in self.coefficients.items()
        )
        return " + ".join([literal(self.intercept), *terms])

    def with_weights(self, members: DataFrame) -> DataFrame:
        """Add ``propensity`` and ``weight``, the inverse probability of the observed arm."""
        is_degenerate = math.isinf(self.intercept)
        propensity = (
            literal(float(self.intercept > 0))
            if is_degenerate
            else sigmoid(self.log_odds())
        )
        weight = "1 / IF(outreach = 1, propensity, 1 - propensity)"
        return with_columns(members, propensity=propensity, weight=weight)


def get_propensity_inputs(rules: FeatureRules = DEFAULT_RULES) -> list[str]:
    return [
        "tenure_years",
        "is_new_member",
        "is_mature_member",
        *(condition.flag_column for condition in rules.conditions),
        "has_priority_condition",
    ]


def with_tenure_years(members: DataFrame) -> DataFrame:
    return with_columns(members, tenure_years="days_since_signup / 365")


def build_propensity_matrix(
    roster: DataFrame, claims: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build the pre-treatment covariates (tenure and conditions) for each labelled member."""
    members = join_feature_blocks(
        with_tenure(roster, rules), build_condition_features(claims, rules)
    )
    members = with_tenure_years(members)
    return project(
        members, "member_id", "outreach", "churn", *get_propensity_inputs(rules)
    )


def fit_propensity(
    members: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> PropensityModel:
    """Fit ridge logistic regression on the unscaled inputs, with an unpenalised intercept.

    Members with identical inputs and outreach are first grouped into one weighted row. Each Newton
    step is then one aggregation over those rows. The fit converges to rounding error in about five
    steps. MLlib's L-BFGS takes ten times as many and leaves an error that inverse propensity
    weights would amplify.
    """
    inputs = get_propensity_inputs(rules)
    pattern_counts = materialize(
        aggregate(members, "outreach", *inputs, members="count(*)")
    )
    (contacted_share,) = aggregate(
        pattern_counts, share=_weighted_mean_sql("outreach")
    ).first()
    if contacted_share in (None, 0, 1):
        return PropensityModel(
            math.inf if contacted_share else -math.inf, dict.fromkeys(inputs, 0.0)
        )

    def build_model(params: np.ndarray) -> PropensityModel:
        intercept, *coefficients = params.tolist()
        return PropensityModel(intercept, dict(zip(inputs, coefficients, strict=True)))

    params = np.array(
        [math.log(contacted_share / (1 - contacted_share))] + [0.0] * len(inputs)
    )
    step = np.zeros_like(params)
    best_objective = math.inf
    for _ in range(MAX_NEWTON_STEPS):
        objective, gradient, hessian = _evaluate_objective(
            pattern_counts, build_model(params - step)
        )
        if objective > best_objective + OBJECTIVE_TOLERANCE:
            step /= 2
            continue
        params, best_objective, step = (
            params - step,
            objective,
            np.linalg.solve(hessian, gradient),
        )
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return build_model(params - step)
    raise ModelError("The propensity model did not converge")


def _weighted_mean_sql(value: str) -> str:
    return f"sum(members * {value}) / sum(members)"


def _evaluate_objective(
    pattern_counts: DataFrame, model: PropensityModel
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the penalised loss, gradient and Hessian of ``model``. The intercept is at index 0."""
    terms = ["1D", *model.coefficients]
    predictions = with_columns(
        pattern_counts, log_odds=model.log_odds(), p=sigmoid("log_odds")
    )
    loss, gradient, lower_triangle = aggregate(
        predictions,
        loss=_weighted_mean_sql(log_loss("log_odds", "outreach")),
        slope=array(_weighted_mean_sql(f"(p - outreach) * {term}") for term in terms),
        lower_half=array(
            _weighted_mean_sql(f"p * (1 - p) * {terms[row]} * {terms[column]}")
            for row, column in zip(*np.tril_indices(len(terms)), strict=True)
        ),
    ).first()
    hessian = np.zeros((len(terms), len(terms)))
    hessian[np.tril_indices(len(terms))] = lower_triangle
    hessian += np.tril(hessian, -1).T

    penalised_params = np.array([0.0, *model.coefficients.values()])
    ridge = np.diag([0.0] + [2 * RIDGE_PENALTY] * len(model.coefficients))
    objective = loss + RIDGE_PENALTY * penalised_params @ penalised_params
    return objective, gradient + ridge @ penalised_params, hessian + ridge


def weighted_churn_rates(weighted_members: DataFrame) -> DataFrame:
    """Compute the weighted churn rate of each arm and the resulting uplift."""

    def churn_rate_sql(outreach: int) -> str:
        arm_filter = f"FILTER (WHERE outreach = {outreach})"
        return f"sum(weight * churn) {arm_filter} / sum(weight) {arm_filter}"

    rates = aggregate(
        weighted_members,
        contacted_churn_rate=churn_rate_sql(1),
        control_churn_rate=churn_rate_sql(0),
    )
    return with_columns(
        rates, weighted_uplift="control_churn_rate - contacted_churn_rate"
    )
