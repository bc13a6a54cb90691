"""Low-cost approximate metrics with known error bounds, for monitoring very large populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    FeatureRules,
    TargetingPolicy,
)
from upliftspark.functions.sql import project
from upliftspark.operators import sketches
from upliftspark.plans.ingest import open_inputs
from upliftspark.queries.common import score_labelled_members, compute_member_values
from upliftspark.runtime import materialize
from upliftspark.sources.schemas import LABELLED_INPUTS


def approx_effect_quantiles(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    policy: TargetingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate percentiles of CATE, baseline risk and weighted uplift for the scoring members."""
    member_values_df = compute_member_values(spark, data_dir, rules, model_path, policy)
    metric_columns = ("cate", "churn_prob_no_outreach", "weighted_uplift")
    return sketches.quantiles(member_values_df, metric_columns, percentiles)


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    rules: FeatureRules = DEFAULT_RULES,
    model_path: str | None = None,
) -> DataFrame:
    """Estimate the saved model's ROC AUC on the labelled members, with guaranteed bounds."""
    scores_df = score_labelled_members(spark, data_dir, rules, model_path)
    return sketches.bounded_auc(materialize(project(scores_df, "churn", "churn_prob")))


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active members for app, web and both combined."""
    app_df, web_df = open_inputs(
        spark, data_dir, [LABELLED_INPUTS.app_usage, LABELLED_INPUTS.web_visits]
    )
    return sketches.active_members({"app": app_df, "web": web_df})


def approx_heavy_members(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters, such as shared accounts and bots, by their ``share`` of an event log."""
    _, *sources = LABELLED_INPUTS
    event_logs = zip(sources, open_inputs(spark, data_dir, sources), strict=True)
    return sketches.find_heavy_hitters(
        {source.table: df for source, df in event_logs}, share
    )
