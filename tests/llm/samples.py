"""Synthetic text generators and brute-force references for steps shared across operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from upliftspark.runtime import create_small_dataframe

# Names that the operators use internally for temporary columns and lambda variables.
INTERNAL_COLUMN_NAMES = (
    "id row digest sketch version cuts span start end key value source doc points kept place"
    " group_size _salt rule host score matches token_ids segment entry turns budget i s"
).split()

PYTHON_OPERATORS = re.compile("Python|Pandas|Arrow")


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=5)) for _ in range(count)
    ]


def make_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def make_docs_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(
        spark, records, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with internal names, plus a map (not sortable or hashable) with a dotted name."""
    extra_cols = {
        name: lit("mine") for name in INTERNAL_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(extra_cols | {"meta.tags": expr("map('a', 1)")})


def brute_force_components(
    items: Mapping[int, object], has_edge: Callable
) -> list[tuple]:
    """Return (id, degree, root, is_root) per node, where root is its component's lowest ID."""
    neighbours = {node: set() for node in items}
    for u, v in combinations(items, 2):
        if has_edge(items[u], items[v]):
            neighbours[u].add(v)
            neighbours[v].add(u)
    roots = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return [
        (node, len(neighbours[node]), roots[node], node == roots[node])
        for node in items
    ]
