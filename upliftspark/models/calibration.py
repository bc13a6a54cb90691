"""Isotonic calibration, which maps a class-weighted model's scores to calibrated probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from upliftspark.functions.sql import aggregate
from upliftspark.runtime import create_small_dataframe


def fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of ``churn`` on ``churn_prob``.

    The model's ``transform`` adds ``calibrated_prob``. Members with the same score are aggregated
    into one weighted point, which leaves the fit unchanged and avoids skew from frequent scores.
    MLlib pools each range of scores on the executors and merges only the pooled results.
    """
    points_df = aggregate(
        scored_df, "churn_prob", churn_rate="avg(churn)", members="count(*)"
    )
    estimator = IsotonicRegression(
        featuresCol="churn_prob",
        labelCol="churn_rate",
        weightCol="members",
        predictionCol="calibrated_prob",
    )
    return estimator.fit(points_df)


def calibration_points(
    spark: SparkSession, model: IsotonicRegressionModel
) -> DataFrame:
    """Return the breakpoints of the piecewise linear calibration function."""
    breakpoints = zip(
        model.boundaries.tolist(), model.predictions.tolist(), strict=True
    )
    return create_small_dataframe(
        spark, breakpoints, "churn_prob double, calibrated_prob double"
    )
