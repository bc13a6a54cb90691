"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Neither step increases the edge count, and long paths shrink geometrically. Adjacency lists are
never collected: each step is a per-node minimum and a join that handles skew from high-degree nodes.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame

from upliftspark.functions.sql import aggregate, project
from upliftspark.llm.frames import with_group_aggregates
from upliftspark.sources.tables import stored


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given (``id``, ``root``) edges."""
    edges = _materialize_oriented_edges(edges)
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        edges = _materialize_oriented_edges(next(steps)(edges))
    return edges


def _materialize_oriented_edges(edges: DataFrame) -> DataFrame:
    oriented = project(
        edges.filter("id <> root"), id="greatest(id, root)", root="least(id, root)"
    )
    return stored(oriented.distinct(), "edges")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, id, root, root, id) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = aggregate(
        _symmetrize_edges(edges), "node", degree="count(*)", smallest="min(neighbour)"
    )
    return nodes.filter("smallest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", smallest="min(neighbour)"
    )
    return project(
        with_min.filter("neighbour > node"),
        id="neighbour",
        root="least(node, smallest)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min = with_group_aggregates(edges, "id", smallest="min(root)")
    return project(with_min, id="IF(root = smallest, id, root)", root="smallest")
