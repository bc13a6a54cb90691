"""Exact statistics computed for many features at once.

Order statistics start from a count of members per feature and distinct value. Features are counts
and ratios of small counts, so map-side aggregation reduces the data by orders of magnitude, and a
single distributed sort of the result covers all features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

from upliftspark.features.matrix import repartition_by_member
from upliftspark.functions.numeric import sum_where
from upliftspark.functions.sql import aggregate, array, literal, project
from upliftspark.operators.metrics import CLASS_COUNTS, area_under_roc
from upliftspark.operators.ordering import exact_median, with_running_sums
from upliftspark.operators.skew import skew_join
from upliftspark.runtime import materialize, create_small_dataframe

# A value is frequent if at least one in this many members has it. No feature can have more
# frequent values than that, which bounds the size of the broadcast rank table.
MAX_FREQUENT_VALUES = 20_000


def _unpivot_features(
    matrix: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    values = array(f"DOUBLE({feature})" for feature in features)
    return matrix.selectExpr(
        *id_columns, f"posexplode({values}) AS (feature_no, value)"
    )


def _value_counts(
    matrix: DataFrame, features: Sequence[str], **agg_exprs: str
) -> DataFrame:
    unpivoted = _unpivot_features(matrix, features, "*")
    return materialize(aggregate(unpivoted, "feature_no", "value", **agg_exprs))


def _aggregate_by_feature(
    df: DataFrame, features: Sequence[str], **agg_exprs: str
) -> DataFrame:
    feature_name_sql = f"{array(map(literal, features))}[feature_no] AS feature"
    return project(
        aggregate(df, "feature_no", **agg_exprs), feature_name_sql, *agg_exprs
    )


def _weighted_mean_sql(weight_column: str) -> str:
    return f"try_divide(sum(value * {weight_column}), sum({weight_column}))"


def feature_summary(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's range, mean, exact median, stddev, zero share and distinct count."""
    counts = _value_counts(
        matrix, features, members="count(*)", mass="value * count(*)"
    )
    variance = (
        "sum(members * pow(value - total_mass / total_members, 2)) / sum(members)"
    )
    return _aggregate_by_feature(
        with_running_sums(counts, ["value"], ["members", "mass"], ["feature_no"]),
        features,
        min_value="min(value)",
        max_value="max(value)",
        mean_value=_weighted_mean_sql("members"),
        median_value=exact_median(
            "value", seen="running_members", total="total_members"
        ),
        std_value=f"IF(count(*) = 1, 0D, sqrt({variance}))",
        zero_share=f"{sum_where('members', 'value = 0')} / sum(members)",
        distinct_values="count(*)",
    )


def lower_medians(matrix: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's lower median, or an empty dict if there are no members."""
    counts = _value_counts(matrix, features, members="count(*)")
    running_counts = with_running_sums(counts, ["value"], ["members"], ["feature_no"])
    upper_half = running_counts.filter("2 * running_members >= total_members")
    return dict(
        _aggregate_by_feature(upper_half, features, median="min(value)").collect()
    )


def feature_auc_screen(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate AUC for churn and its mean in each class."""
    counts = _value_counts(matrix, features, **CLASS_COUNTS)
    return _aggregate_by_feature(
        with_running_sums(counts, ["value DESC"], list(CLASS_COUNTS), ["feature_no"]),
        features,
        auc=area_under_roc(),
        churner_mean=_weighted_mean_sql("churners"),
        non_churner_mean=_weighted_mean_sql("non_churners"),
    )


def feature_drift(
    labelled: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature across two populations by mean and Kolmogorov-Smirnov distance."""
    combined = project(labelled, *features, is_labelled="TRUE").union(
        project(scoring, *features, is_labelled="FALSE")
    )
    counts = _value_counts(
        combined,
        features,
        labelled="count_if(is_labelled)",
        scoring="count_if(NOT is_labelled)",
    )
    labelled_cdf = "try_divide(running_labelled, total_labelled)"
    scoring_cdf = "try_divide(running_scoring, total_scoring)"
    return _aggregate_by_feature(
        with_running_sums(counts, ["value"], ["labelled", "scoring"], ["feature_no"]),
        features,
        labelled_mean=_weighted_mean_sql("labelled"),
        scoring_mean=_weighted_mean_sql("scoring"),
        ks_distance=f"max(abs({labelled_cdf} - {scoring_cdf}))",
    )


def covariate_balance(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean per arm and standardized mean difference (pooled stddev)."""
    arm_stats = aggregate(
        _unpivot_features(matrix, features, "outreach"),
        "feature_no",
        "outreach",
        mean="avg(value)",
        variance="IF(min(value) = max(value), 0D, var_pop(value))",
    )
    contacted_mean = "max(mean) FILTER (WHERE outreach = 1)"
    control_mean = "max(mean) FILTER (WHERE outreach = 0)"
    return _aggregate_by_feature(
        arm_stats,
        features,
        contacted_mean=contacted_mean,
        control_mean=control_mean,
        standardized_difference=f"try_divide({contacted_mean} - {control_mean}, sqrt(avg(variance)))",
    )


def rank_correlations(
    matrix: DataFrame,
    features: Sequence[str],
    max_frequent_values: int = MAX_FREQUENT_VALUES,
) -> DataFrame:
    """Compute Spearman's correlation for every pair of features; null if either is constant.

    MLlib's Spearman sorts every value and buffers ties in one task, and most members tie at 0 in
    many features. Ranks are therefore computed per distinct value and joined back, and MLlib is
    used only for the Pearson step.
    """
    matrix = materialize(project(repartition_by_member(matrix), "member_id", *features))
    pairs = list(combinations(range(len(features)), 2))
    correlations = dict.fromkeys(pairs)
    if len(matrix.take(2)) == 2:
        ranks = materialize(_build_rank_vectors(matrix, features, max_frequent_values))
        pearson = Correlation.corr(ranks, "ranks").first()[0]
        correlations |= {
            pair: float(pearson[pair])
            for pair in pairs
            if not math.isnan(pearson[pair])
        }
    return create_small_dataframe(
        matrix.sparkSession,
        ((features[i], features[j], value) for (i, j), value in correlations.items()),
        "feature_a string, feature_b string, correlation double",
    )


def _build_rank_vectors(
    matrix: DataFrame, features: Sequence[str], max_frequent_values: int
) -> DataFrame:
    """Build a vector of zero-centred feature ranks per member. Ties get their average rank."""
    counts = _value_counts(matrix, features, members="count(*)")
    ranks = project(
        with_running_sums(counts, ["value"], ["members"], ["feature_no"]),
        "feature_no",
        "value",
        centred_rank="running_members - (members + total_members) / 2",
        is_frequent=f"members * {max_frequent_values} >= total_members",
    )
    ranked_values = skew_join(
        _unpivot_features(matrix, features, "member_id"),
        frequent=ranks.filter("is_frequent"),
        rare=ranks.filter("NOT is_frequent"),
        keys=["feature_no", "value"],
    )
    rank_array = array(
        f"max(centred_rank) FILTER (WHERE feature_no = {index})"
        for index in range(len(features))
    )
    member_ranks = aggregate(ranked_values, "member_id", ranks=rank_array)
    return member_ranks.select(array_to_vector("ranks").alias("ranks"))
