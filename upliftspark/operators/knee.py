"""Knee detection on the cumulative net value curve, used to choose the outreach cutoff.

Uses Kneedle (Satopää et al., 2011). Scale rank and cumulative value to [0, 1], take the last rank
at which the curve is furthest above the diagonal, and accept it if that difference exceeds the
final one by more than one step along the rank axis.

Members are contacted in descending order of value, so the curve is concave. The difference curve
is non-decreasing exactly while a member's value is at least the diagonal's slope. The knee is
therefore the count of such members, found in two aggregations without sorting or building the curve.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from upliftspark.functions.numeric import sum_where
from upliftspark.functions.sql import (
    Constant,
    aggregate,
    array,
    literal,
    project,
    struct,
)


def find_knees(members: DataFrame, net_values: Mapping[Constant, str]) -> DataFrame:
    """Find the knee of each scenario, returning one row per ``scenario``.

    ``net_values`` maps each scenario name to the SQL expression for a member's net value.
    Without a knee, ``outreach_size`` is the whole population. ``cutoff_value`` is the net value of
    the last member selected, ``selected_value`` the sum over selected members and ``total_value``
    the overall sum. All scenarios share two passes over ``members``, which should be materialized.
    """
    diagonals = aggregate(
        members, outlines=array(map(_diagonal_sql, net_values.values()))
    )
    summaries_sql = array(
        _curve_summary_sql(scenario, f"({value})", f"outlines[{index}]")
        for index, (scenario, value) in enumerate(net_values.items())
    )
    summaries = aggregate(
        members.withColumn("outlines", diagonals.scalar()), curves=summaries_sql
    )
    drop_after_peak = "(members - peak_rank) * slope - (total_value - peak_sum)"
    return project(
        summaries.selectExpr("inline(curves)"),
        "scenario",
        "members",
        "top_member",
        "total_value",
        "profitable_members",
        "best_net_value",
        knee_found=f"coalesce(slope > 0 AND {drop_after_peak} > slope, FALSE)",
        outreach_size="IF(knee_found, peak_rank, members)",
        cutoff_value="IF(knee_found, peak_value, least_value)",
        selected_value="IF(knee_found, peak_sum, total_value)",
    )


def is_selected_sql(knee: Row, net_value: str) -> str:
    """Return a SQL predicate for the members selected by a ``find_knees`` row, without ranking.

    Tied members fall on the same side of a knee, except that rank 1 is always selected.
    """
    if knee.outreach_size == 1:
        return f"member_id = {literal(knee.top_member)}"
    return f"({net_value}) >= {literal(knee.cutoff_value)}"


def _diagonal_sql(value: str) -> str:
    """Return aggregate SQL for the top member's value and the diagonal's unscaled slope."""
    top_value = f"max({value})"
    curve_max = f"IF({top_value} > 0, sum(greatest({value}, 0D)), {top_value})"
    curve_min = f"least({top_value}, sum({value}))"
    return struct(
        first=top_value, slope=f"try_divide({curve_max} - {curve_min}, count(*) - 1)"
    )


def _curve_summary_sql(scenario: Constant, value: str, diagonal: str) -> str:
    """Return aggregate SQL for the curve's peak above the diagonal, its maximum and its end."""
    peak_filter = f"FILTER (WHERE {value} >= {diagonal}.slope)"
    return struct(
        scenario=literal(scenario),
        members="count(*)",
        slope=f"max({diagonal}.slope)",
        top_member=f"min(member_id) FILTER (WHERE {value} = {diagonal}.first)",
        peak_rank=f"greatest(count(*) {peak_filter}, 1)",
        peak_value=f"coalesce(min({value}) {peak_filter}, max({value}))",
        peak_sum=f"coalesce(sum({value}) {peak_filter}, max({value}))",
        least_value=f"min({value})",
        total_value=sum_where(value),
        profitable_members=f"count_if({value} > 0)",
        best_net_value=sum_where(value, f"{value} > 0"),
    )
