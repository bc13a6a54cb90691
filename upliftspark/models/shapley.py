"""Exact Shapley values of a tree ensemble, relative to a single baseline (a typical member).

Shapley values are additive over leaves. When features are switched from the baseline value to the
member's in random order, a leaf is reached once all features satisfied only by the member have been
switched, and until the first feature satisfied only by the baseline is. That probability depends
only on those two counts, so feature subsets are never enumerated (Lundberg et al., 2020).
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from upliftspark.functions.sql import aggregate, array, literal, project, with_columns
from upliftspark.models.ensemble import Leaf, TreeEnsemble

# Sums below this magnitude are rounding error from cancelling terms and are set to zero.
ROUNDING_TOLERANCE = 1e-12

_LEAVES_SCHEMA = """array<struct<
    risk: double, effect: double,
    ranges: array<struct<feature_no: int, low: double, high: double, is_typical: boolean>>>>"""


def shapley_contributions(
    members: DataFrame,
    model: TreeEnsemble,
    baseline: Mapping[str, float],
    keys: Sequence[str],
) -> DataFrame:
    """Compute the contribution to risk and effect for each member and feature in ``baseline``.

    Risk is the log-odds of churn without outreach; effect is the reduction in log-odds with
    outreach. All leaves are evaluated within the member's partition, so only sums are shuffled.
    """
    leaves = [
        _leaf_to_ranges(leaf, baseline)
        for tree in model.trees.values()
        for leaf in tree
    ]
    max_ranges = max(len(leaf["ranges"]) for leaf in leaves)

    def in_range_sql(bounds: str) -> str:
        return f"(inputs[{bounds}.feature_no] >= {bounds}.low AND inputs[{bounds}.feature_no] < {bounds}.high)"

    def range_count_sql(member_matches: bool, baseline_matches: bool) -> str:
        ranges = (f"get(ranges, {index})" for index in range(max(max_ranges, 1)))
        return " + ".join(
            f"IF({in_range_sql(bounds)} = {member_matches} AND {bounds}.is_typical = {baseline_matches}, 1, 0)"
            for bounds in ranges
        )

    members = project(
        members, *keys, inputs=array(f"DOUBLE({name})" for name in baseline)
    )
    leaves_sql = (
        f"inline(from_json({literal(json.dumps(leaves))}, {literal(_LEAVES_SCHEMA)}))"
    )
    reachable_leaves = with_columns(
        members.selectExpr("*", leaves_sql).filter(
            f"{range_count_sql(False, False)} = 0"
        ),
        opening=range_count_sql(True, False),
        closing=range_count_sql(False, True),
    )
    permutation_prob = (
        "factorial(opening) * factorial(closing) / factorial(opening + closing)"
    )
    shapley_weight = f"{permutation_prob} / IF(step.is_typical, -closing, opening)"
    terms = project(
        with_columns(reachable_leaves, step="explode(ranges)").filter(
            f"{in_range_sql('step')} != step.is_typical"
        ),
        *keys,
        "step.feature_no",
        value="inputs[step.feature_no]",
        risk=f"risk * {shapley_weight}",
        effect=f"effect * {shapley_weight}",
    )
    zero_terms = members.selectExpr(*keys, "posexplode(inputs)", "0D", "0D")

    def total_sql(name: str) -> str:
        return f"IF(abs(sum({name})) < {literal(ROUNDING_TOLERANCE)}, 0D, sum({name}))"

    totals = {name: total_sql(name) for name in ("risk", "effect")}
    return project(
        aggregate(terms.union(zero_terms), *keys, "feature_no", "value", **totals),
        *keys,
        feature=f"{array(map(literal, baseline))}[feature_no]",
        feature_value="value",
        typical_value=f"{array(map(literal, baseline.values()))}[feature_no]",
        risk_contribution="risk",
        effect_contribution="effect",
    )


def _leaf_to_ranges(leaf: Leaf, baseline: Mapping[str, float]) -> dict:
    """Convert a leaf to one range per feature, plus the risk and effect it adds when all match."""
    bounds = defaultdict(lambda: (-math.inf, math.inf))
    for feature, threshold, is_below in leaf.path:
        low, high = bounds[feature]
        bounds[feature] = (
            (low, min(high, threshold)) if is_below else (max(low, threshold), high)
        )
    low, high = bounds.pop("outreach", (-math.inf, math.inf))
    control_value, contacted_value = (
        leaf.value * (low <= outreach < high) for outreach in (0, 1)
    )
    ranges = [
        {
            "feature_no": list(baseline).index(feature),
            "low": low,
            "high": high,
            "is_typical": low <= baseline[feature] < high,
        }
        for feature, (low, high) in bounds.items()
    ]
    return {
        "risk": control_value,
        "effect": control_value - contacted_value,
        "ranges": ranges,
    }
