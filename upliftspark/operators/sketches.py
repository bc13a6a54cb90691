"""Approximate monitoring metrics. Only fixed-size sketches are shuffled, never member rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from upliftspark.functions.dates import to_date
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    is_in,
    project,
    struct,
    with_columns,
)
from upliftspark.operators.metrics import CLASS_COUNTS
from upliftspark.operators.skew import find_frequent_members
from upliftspark.runtime import map_concurrently, create_small_dataframe, union_all

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2 ** 15 HyperLogLog registers give a relative standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def quantiles(
    members: DataFrame, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of several columns in a single pass."""
    fractions = array(literal(percentile / 100) for percentile in percentiles)
    percentiles_df = aggregate(
        members,
        members="count(*)",
        **{
            m: f"percentile_approx({m}, {fractions}, {QUANTILE_ACCURACY})"
            for m in measures
        },
    )
    estimates = array(
        struct(
            measure=literal(measure),
            percentile=literal(percentile),
            members="members",
            estimate=f"{measure}[{index}]",
        )
        for measure in measures
        for index, percentile in enumerate(percentiles)
    )
    return percentiles_df.selectExpr(f"inline({estimates})")


def bounded_auc(scored_df: DataFrame, num_quantiles: int = 400) -> DataFrame:
    """Estimate AUC with guaranteed bounds, in two passes over ``scored_df`` without sorting it.

    Scores are binned at quantiles of the churners' scores. Each cut point gets its own bin, in
    which all pairs are exact ties, so only pairs within a bin between two cut points have an
    unknown order. Each such bin holds little more than ``1 / num_quantiles`` of the churners, so
    the bounds are at most that far apart for any score distribution.
    """
    fractions = array(
        literal(step / num_quantiles) for step in range(num_quantiles + 1)
    )
    quantiles_expr = f"percentile_approx(churn_prob, {fractions}, {QUANTILE_ACCURACY})"
    cut_points = set(
        aggregate(scored_df.filter("churn = 1"), marks=quantiles_expr).first().marks
        or ()
    )
    bin_edges = sorted(
        {
            -math.inf,
            0.5,
            math.inf,
            *cut_points,
            *(math.nextafter(x, 2) for x in cut_points),
        }
    )
    binned_df = Bucketizer(
        splits=bin_edges, inputCol="churn_prob", outputCol="bin"
    ).transform(scored_df)

    churners = non_churners = concordant_pairs = max_error = 0
    for row in sorted(
        aggregate(binned_df, "bin", **CLASS_COUNTS).collect(), reverse=True
    ):
        concordant_pairs += row.non_churners * (churners + row.churners / 2)
        if bin_edges[int(row.bin)] not in cut_points:
            max_error += row.non_churners * row.churners / 2
        churners += row.churners
        non_churners += row.non_churners
    total_pairs = churners * non_churners
    auc_values = [
        (concordant_pairs + sign * max_error) / total_pairs if total_pairs else None
        for sign in (0, -1, 1)
    ]
    return create_small_dataframe(
        scored_df.sparkSession,
        [(churners, non_churners, *auc_values)],
        "churners bigint, non_churners bigint,"
        " auc_estimate double, auc_low double, auc_high double",
    )


def active_members(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate daily and trailing 7-day active members, per channel and overall (``any``).

    Each log is scanned once to build a HyperLogLog sketch per day. The 7-day and ``any`` counts
    come from unions of those sketches.
    """
    events = union_all(
        project(
            log_df.filter("member_id IS NOT NULL AND ts IS NOT NULL"),
            "member_id",
            source=literal(channel),
            day=to_date("ts"),
        )
        for channel, log_df in channels.items()
    )
    daily_sketches = aggregate(
        events,
        "source",
        "day",
        row_count="count(*)",
        members=f"hll_sketch_agg(member_id, {DISTINCT_SKETCH_BITS})",
    )
    channel_sketches = with_columns(
        daily_sketches, channel="explode(array(source, 'any'))"
    )
    window_sketches = with_columns(channel_sketches, age="explode(sequence(0, 6))")
    return aggregate(
        window_sketches,
        "channel",
        "date_add(day, age) AS date",
        row_count="sum(row_count) FILTER (WHERE age = 0)",
        active_members="hll_sketch_estimate(hll_union_agg(members) FILTER (WHERE age = 0))",
        active_members_7d="hll_sketch_estimate(hll_union_agg(members))",
    ).filter("row_count IS NOT NULL")


def find_heavy_hitters(
    logs: Mapping[str, DataFrame], min_share: float = 0.001
) -> DataFrame:
    """Find members that account for at least ``min_share`` of a log's rows with a non-null id.

    The first pass finds a bounded candidate set with no false negatives. The second counts each
    candidate exactly and aggregates all other members into one group.
    """

    def find_in_log(name: str) -> DataFrame:
        non_null_df = logs[name].filter("member_id IS NOT NULL")
        is_candidate = is_in(
            "member_id", find_frequent_members(non_null_df, min_share / 2)
        )
        counts = aggregate(
            non_null_df,
            f"IF({is_candidate}, member_id, NULL) AS member_id",
            estimated_rows="count(*)",
        )
        return (
            counts.withColumn(
                "log_rows", aggregate(counts, total="sum(estimated_rows)").scalar()
            )
            .filter(
                f"member_id IS NOT NULL AND estimated_rows / log_rows >= {literal(min_share)}"
            )
            .selectExpr(
                f"{literal(name)} AS log_name",
                "member_id",
                "log_rows",
                "estimated_rows",
            )
        )

    return union_all(
        map_concurrently(next(iter(logs.values())).sparkSession, find_in_log, logs)
    )
