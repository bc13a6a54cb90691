"""A tree ensemble that is stored as a table of leaves and scored as one expression.

Any boosting library can export this format. Scoring needs no join or shuffle. Small models also
avoid Python: each tree compiles to nested ``IF``s, so a row evaluates one path per tree. Large
models are delegated to ``batches``, which gives the same results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from upliftspark.errors import ModelError
from upliftspark.functions.numeric import sigmoid
from upliftspark.functions.sql import array, literal, project, struct
from upliftspark.models.base import require_inputs, save_input_names
from upliftspark.models.batches import Branch, sum_tree_groups
from upliftspark.runtime import collect_bounded, create_small_dataframe
from upliftspark.sources.schemas import to_ddl
from upliftspark.sources.tables import write_table

LEAVES_TABLE = "model_leaves"
LEAF_COLUMNS = {
    "leaf_id": "bigint",
    "tree_no": "int",
    "tests": "array<struct<feature: string, threshold: double, below: boolean>>",
    "leaf_value": "double",
}

# The session setting that guards against loading a table that is too large to be a model.
MAX_LEAVES_SETTING = "spark.upliftspark.maxModelLeaves"
DEFAULT_MAX_LEAVES = 1_000_000

# At or above this leaf count, batch scoring is faster than traversing the trees row by row.
MIN_BATCHED_LEAVES = 1_000

# Whole-stage code generation would put all trees into one Java method, too long for the JIT
# compiler to accept. A higher-order function keeps its projection out of the fused stage, and Spark
# then generates many short methods instead, which run about eight times as fast.
_UNFUSED_ZERO = "aggregate(array(0D), 0D, (total, term) -> total + term)"


class SplitCondition(NamedTuple):
    """A condition on the path to a leaf, met when ``feature < threshold`` equals ``below``."""

    feature: str
    threshold: float
    below: bool


class Leaf(NamedTuple):
    """A leaf that adds ``value`` to the churn log-odds if every condition in ``path`` is met."""

    path: tuple[SplitCondition, ...]
    value: float


@dataclass(frozen=True)
class TreeEnsemble:
    """The leaves of each tree, keyed by tree number in boosting order."""

    trees: Mapping[int, Sequence[Leaf]]
    inputs: Sequence[str]

    def __post_init__(self) -> None:
        if not self.trees:
            raise ModelError("The model has no trees")
        unknown_inputs = sorted(set(self.thresholds()) - set(self.inputs))
        if unknown_inputs:
            raise ModelError(f"The model names the unknown inputs {unknown_inputs}")

    @classmethod
    def from_table(cls, leaves: DataFrame, inputs: Sequence[str]) -> TreeEnsemble:
        trees = defaultdict(list)
        limit = int(
            leaves.sparkSession.conf.get(MAX_LEAVES_SETTING, str(DEFAULT_MAX_LEAVES))
        )
        rows = collect_bounded(leaves, f"The model (see {MAX_LEAVES_SETTING})", limit)
        for row in sorted(rows, key=lambda row: (row.tree_no, row.leaf_id)):
            path = tuple(
                SplitCondition(cond.feature, cond.threshold, cond.below)
                for cond in row.tests
            )
            trees[row.tree_no].append(Leaf(path, row.leaf_value))
        return cls(dict(trees), tuple(inputs))

    def save(self, spark: SparkSession, folder: str) -> None:
        leaves = (
            (tree_no, leaf) for tree_no, tree in self.trees.items() for leaf in tree
        )
        records = (
            (leaf_id, tree_no, [cond._asdict() for cond in leaf.path], leaf.value)
            for leaf_id, (tree_no, leaf) in enumerate(leaves, start=1)
        )
        write_table(
            create_small_dataframe(spark, records, to_ddl(LEAF_COLUMNS)),
            folder,
            LEAVES_TABLE,
        )
        save_input_names(spark, folder, self.inputs)

    def to_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        return self

    def first_trees(self, count: int) -> TreeEnsemble:
        """Return the ensemble truncated to its first ``count`` trees."""
        return TreeEnsemble(dict(list(self.trees.items())[:count]), self.inputs)

    def thresholds(self) -> dict[str, list[float]]:
        """Return the sorted split thresholds of each feature that the model uses."""
        by_feature = defaultdict(set)
        for tree in self.trees.values():
            for leaf in tree:
                for cond in leaf.path:
                    by_feature[cond.feature].add(cond.threshold)
        return {feature: sorted(values) for feature, values in by_feature.items()}

    def tree_terms(self, **fixed: float) -> list[str]:
        """Return a SQL expression for each tree's contribution to the log-odds."""
        first, *rest = (_tree_sql(tree, fixed) for tree in self.trees.values())
        return [f"{_UNFUSED_ZERO} + {first}", *rest]

    def log_odds(self, **fixed: float) -> str:
        return _pairwise_sum_sql(self.tree_terms(**fixed))

    def score(self, members: DataFrame, output: str, **fixed: float) -> DataFrame:
        require_inputs(members, self.inputs, fixed)
        sums = self._batched_sums([slice(None)], fixed)
        if sums is None:
            return project(members, "*", **{output: sigmoid(self.log_odds(**fixed))})
        sums_df = members.withColumn("_sums", sums)
        return project(sums_df, "*", **{output: sigmoid("_sums[0]")}).drop("_sums")

    def score_stages(
        self, members: DataFrame, tree_counts: Sequence[int], keep: Sequence[str]
    ) -> DataFrame:
        """Return staged ``churn_prob`` predictions, one row per member and number of ``trees``.

        Each tree is evaluated once, regardless of how many counts are requested.
        """
        require_inputs(members, self.inputs)
        counts = sorted(set(tree_counts))
        spans = {
            f"up_to_{end}": slice(start, end) for start, end in pairwise([0, *counts])
        }
        sums = self._batched_sums(list(spans.values()), {})
        if sums is None:
            terms = self.tree_terms()
            span_sums = {
                name: _pairwise_sum_sql(terms[span]) for name, span in spans.items()
            }
        else:
            members = members.withColumn("_sums", sums)
            span_sums = {name: f"_sums[{i}]" for i, name in enumerate(spans)}
        stages = array(
            struct(trees=literal(count), churn_prob=sigmoid(log_odds))
            for count, log_odds in zip(
                counts, accumulate(span_sums, "{} + {}".format), strict=True
            )
        )
        return project(members, *keep, **span_sums).selectExpr(
            *keep, f"inline({stages})"
        )

    def _batched_sums(
        self, spans: Sequence[slice], fixed: Mapping[str, float]
    ) -> Column | None:
        """Return the log-odds contribution of each span of trees, or None to fall back to SQL."""
        if sum(map(len, self.trees.values())) < MIN_BATCHED_LEAVES:
            return None
        split_features = [name for name in self.thresholds() if name not in fixed]
        trees = [_build_branch(tree, fixed) for tree in self.trees.values()]
        if None in trees or not split_features:
            return None
        return sum_tree_groups([trees[span] for span in spans], split_features)


def _build_branch(
    leaves: Sequence[Leaf], fixed: Mapping[str, float], depth: int = 0
) -> Branch | None:
    """Build a subtree from leaves sharing their first ``depth`` conditions; None if not a tree."""
    if not leaves:
        return 0.0
    splits = {
        leaf.path[depth][:2] if len(leaf.path) > depth else None for leaf in leaves
    }
    if len(splits) > 1 or None in splits:
        return leaves[0].value if len(leaves) == 1 else None
    feature, threshold = splits.pop()
    left, right = (
        _build_branch(
            [leaf for leaf in leaves if leaf.path[depth].below == side],
            fixed,
            depth + 1,
        )
        for side in (True, False)
    )
    if None in (threshold, left, right):
        return None
    if feature in fixed:
        return left if fixed[feature] < threshold else right
    return feature, threshold, left, right


def _pairwise_sum_sql(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum, so that hundreds of terms nest only a few levels deep."""
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return (
        f"({_pairwise_sum_sql(terms[:middle])} + {_pairwise_sum_sql(terms[middle:])})"
    )


def _tree_sql(leaves: Sequence[Leaf], fixed: Mapping[str, float]) -> str:
    """Build SQL that branches on the common root split, or sums per-leaf terms if there is none."""
    if not leaves:
        return "0D"
    splits = {leaf.path[0][:2] if leaf.path else None for leaf in leaves}
    if len(splits) > 1 or None in splits:
        return " + ".join(_leaf_sql(leaf, fixed) for leaf in leaves)

    def branch_sql(below: bool) -> str:
        subtree = [
            Leaf(leaf.path[1:], leaf.value)
            for leaf in leaves
            if leaf.path[0].below == below
        ]
        return _tree_sql(subtree, fixed)

    feature, threshold = splits.pop()
    if feature in fixed:
        return branch_sql(fixed[feature] < threshold)
    return (
        f"IF({feature} < {literal(threshold)}, {branch_sql(True)}, {branch_sql(False)})"
    )


def _leaf_sql(leaf: Leaf, fixed: Mapping[str, float]) -> str:
    predicate = " AND ".join(
        f"{fixed.get(feature, feature)} {'<' if below else '>='} {literal(threshold)}"
        for feature, threshold, below in leaf.path
    )
    return (
        f"IF({predicate}, {literal(leaf.value)}, 0D)"
        if predicate
        else literal(leaf.value)
    )
