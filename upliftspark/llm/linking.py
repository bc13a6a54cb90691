"""Link counts and connected components from candidate buckets, without materializing a row per pair.

1. Exact duplicates are collapsed into one item that records the group size.
2. Items that share a bucket are partitioned into *blocks* of bounded size, co-locating neighbours.
3. Two blocks that share a bucket form a *tile*, which is verified by one task. An item is shuffled
   once to each block that holds one of its candidates, and each pair is compared in exactly one
   tile, regardless of how many buckets it shares.
4. Each tile returns one row per item with its link count and the smallest id connected to it.

Exact link counts require comparing every candidate pair, so the cost is quadratic in the size of a
group of distinct near-duplicates. The work is distributed evenly across tiles and is not capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from upliftspark.functions.sql import aggregate, project, with_columns
from upliftspark.llm.components import find_component_roots
from upliftspark.llm.frames import salted_join, split_by_keys, with_group_aggregates
from upliftspark.sources.tables import stored

# Takes a tile and a boolean matrix of pairs to compare; yields (row index, linked row indices).
Verifier = Callable[[pa.Table, np.ndarray], Iterable[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class BlockSize:
    """Target average block size. Controls task memory usage without affecting the result."""

    items: int = 1_000
    payload_bytes: int = 8 * 1024 * 1024


@dataclass(frozen=True)
class DuplicateGroups:
    """Groups of exact duplicates. ``members`` maps each ``id`` to its ``digest``.

    ``items`` has one row per digest with its smallest ``id``, ``group_size`` and ``sketch``.
    """

    members: DataFrame
    items: DataFrame


def group_exact_duplicates(sketches: DataFrame) -> DuplicateGroups:
    """Group rows of ``id``, ``digest`` and ``sketch`` by digest.

    Null digests are excluded from ``items`` and are never linked. Rows with a null id are dropped.
    Rows that share an id are deduplicated by keeping the one with the smallest digest.
    """
    members = aggregate(
        sketches.filter("id IS NOT NULL"),
        "id",
        digest="min(digest)",
        sketch="min_by(sketch, digest)",
    )
    members = stored(members, "members")
    items = aggregate(
        members.filter("digest IS NOT NULL"),
        "digest",
        id="min(id)",
        group_size="count(*)",
        sketch="any_value(sketch)",
    )
    return DuplicateGroups(members.select("id", "digest"), stored(items, "items"))


def find_connected_components(
    copies: DuplicateGroups,
    entries: DataFrame,
    payloads: DataFrame,
    verify: Verifier,
    block: BlockSize,
) -> DataFrame:
    """Return each member's ``id``, link count (``n_links``) and smallest connected id (``class_id``).

    ``entries`` has one row of ``id``, ``bucket`` and ``payload_bytes`` per item and bucket.
    ``payloads`` has ``id``, ``digest`` and any columns ``verify`` needs besides the sketch. Payloads
    are prefiltered so that few non-candidate rows are shuffled.
    """
    assignments = stored(
        copies.items.join(_assign_blocks(entries, block), "id"), "routes"
    )
    payloads, _ = split_by_keys(payloads, assignments, "id")
    tiled = with_columns(
        payloads.join(assignments, ["id", "digest"]).dropDuplicates(["id", "digest"]),
        partner="explode(partners)",
    )
    tiled = with_columns(
        tiled, low="least(block, partner)", high="greatest(block, partner)"
    )

    def compute_tile_links(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        group_sizes = tile["group_size"].to_numpy()
        link_counts = np.zeros_like(group_sizes)
        roots = ids.copy()
        for row, partners in verify(tile, get_tile_pairs(tile)):
            link_counts[row] += group_sizes[partners].sum()
            link_counts[partners] += group_sizes[row]
            merge_roots(roots, row, partners)
        return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    tile_links = (
        tiled.drop("digest", "partners", "partner")
        .groupBy("low", "high")
        .applyInArrow(compute_tile_links, "id long, links long, root long")
    )
    return _classes(copies, stored(tile_links, "links"))


def get_tile_pairs(tile: pa.Table) -> np.ndarray:
    """Return a mask selecting each row pair in the tile of blocks ``low`` and ``high`` once."""
    keys = tile["id" if tile["low"][0] == tile["high"][0] else "block"].to_numpy()
    return keys[:, None] < keys


def merge_roots(roots: np.ndarray, row: int, partners: np.ndarray) -> None:
    """Merge the components of ``row`` and its ``partners`` in place, keeping the smallest root."""
    unique_roots = np.unique(np.append(roots[partners], roots[row]))
    if len(unique_roots) > 1:
        roots[np.isin(roots, unique_roots)] = unique_roots[0]


def _assign_blocks(entries: DataFrame, block: BlockSize) -> DataFrame:
    """Assign each item with candidates a ``block`` and list its candidates' blocks in ``partners``.

    Items are grouped by the smallest id in any of their buckets, and each group is split into
    blocks. Only the distinct blocks are collected for each bucket, never the items.
    """
    buckets = aggregate(entries, "bucket", group_size="count(*)", leader="min(id)")
    shared_entries = salted_join(entries, buckets.filter("group_size > 1"), "bucket")
    candidates = aggregate(
        shared_entries,
        "id",
        buckets="collect_list(bucket)",
        leader="min(leader)",
        load=f"greatest(1 / {block.items}, max(payload_bytes) / {block.payload_bytes})",
    )
    blocks = project(
        with_group_aggregates(
            stored(candidates, "candidates"), "leader", parts="ceil(sum(load))"
        ),
        "id",
        block="xxhash64(leader, pmod(xxhash64(id), parts))",
        bucket="explode(buckets)",
    )
    bucket_blocks = with_group_aggregates(
        stored(blocks, "blocks"), "bucket", blocks="collect_set(block)"
    )
    return aggregate(
        bucket_blocks,
        "id",
        block="min(block)",
        partners="array_distinct(flatten(collect_set(blocks)))",
    )


def _classes(copies: DuplicateGroups, tile_links: DataFrame) -> DataFrame:
    link_counts = aggregate(tile_links, "id", links="sum(links)")
    items = project(
        copies.items.join(link_counts, "id", "left").join(
            find_component_roots(tile_links), "id", "left"
        ),
        "digest",
        "group_size",
        n_links="nvl(links, 0) + group_size - 1",
        class_id="nvl(root, id)",
    )
    members = copies.members
    linked = salted_join(
        members.filter("digest IS NOT NULL"),
        items.filter("n_links > 0"),
        "digest",
        "left",
    )
    members = linked.unionByName(
        members.filter("digest IS NULL"), allowMissingColumns=True
    )
    return project(
        members, "id", n_links="nvl(n_links, 0)", class_id="nvl(class_id, id)"
    )
