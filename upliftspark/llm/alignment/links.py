"""Count token links between two vocabularies over a corpus, and score documents by those counts.

Within an alignment group, every A token is *linked* to every B token. An id pair is counted once
per document that links it. Counts are partially aggregated in each task, so only sums are shuffled.

For scoring, the most frequent pairs are broadcast, up to a fixed limit, because they are the hot
keys that would skew a join. The remaining pairs go through a regular join.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, struct

from upliftspark.functions.sql import aggregate, with_columns
from upliftspark.llm.alignment.fragments import side_offsets, unpack_tokens
from upliftspark.llm.batches import expand_ranges, map_values, sizes_to_offsets
from upliftspark.llm.frames import unpack_rows, with_struct_fields
from upliftspark.sources.tables import stored

MAX_BROADCAST_PAIRS = 1_000_000

# Groups with more links than this have their ids deduplicated before pairing.
MAX_PLAIN_LINKS = 4_096

ID_BITS = 32
PAIR_COLUMNS = ["a_id", "b_id"]
SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
LINKS_SCHEMA = f"""struct<{", ".join(f"{name}: long" for name in SIZE_COLUMNS)},
    links: array<struct<a_id: int, b_id: int, times: long>>>"""


def with_links(aligned_df: DataFrame, alignment_col: str = "alignment") -> DataFrame:
    """Replace each row's alignment with ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``links``.

    ``links`` lists each distinct (``a_id``, ``b_id``) pair with its link count in ``times``.
    Null or empty alignments have no links, and long ones are not truncated. Duplicate rows are
    preserved, empty input gives empty output, and output columns overwrite those of the same name.
    """
    return with_struct_fields(
        aligned_df, arrow_udf(_compute_links, LINKS_SCHEMA)(alignment_col)
    ).drop(alignment_col)


def count_links(linked_df: DataFrame) -> DataFrame:
    """Count the rows that link each (``a_id``, ``b_id``) pair, as ``n_docs``.

    ``is_best`` flags the pairs with the highest count for their A id, including ties.
    Duplicate rows are counted separately, and empty input gives no pairs.
    """
    counts_df = aggregate(
        linked_df.selectExpr("inline(links)"), *PAIR_COLUMNS, n_docs="count(*)"
    )
    return with_columns(
        counts_df, is_best="n_docs = max(n_docs) OVER (PARTITION BY a_id)"
    )


def score_links(
    linked_df: DataFrame,
    counts_df: DataFrame | None = None,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace each row's ``links`` with frequency scores, using the input's own counts by default.

    ``n_best`` counts the links whose pair is the most frequent for its A id, and ``count_sum`` sums
    ``n_docs`` over all links. Pairs missing from ``counts_df`` contribute nothing, and rows without
    links score zero. Other edge cases are handled as in ``with_links``. ``max_broadcast_pairs``
    does not affect the result.
    """
    row_struct = struct(
        *(f"`{name}`" for name in linked_df.drop("links").columns)
    ).alias("row")
    rows_df = with_columns(
        linked_df.select(row_struct, "links"), row_no="monotonically_increasing_id()"
    )
    rows_df = stored(rows_df, "links")
    counts_df = stored(
        count_links(rows_df) if counts_df is None else counts_df, "link_counts"
    )
    broadcast_threshold = _broadcast_count_threshold(counts_df, max_broadcast_pairs)

    links_df = rows_df.selectExpr("row_no", "inline(links)")
    frequent_df = broadcast(counts_df.filter(f"n_docs >= {broadcast_threshold}"))
    matched_df = links_df.join(frequent_df, PAIR_COLUMNS)
    if broadcast_threshold:
        rare_df = counts_df.filter(f"n_docs < {broadcast_threshold}")
        matched_df = matched_df.union(
            links_df.join(frequent_df, PAIR_COLUMNS, "anti").join(rare_df, PAIR_COLUMNS)
        )
    score_exprs = {
        "n_best": "sum(IF(is_best, times, 0))",
        "count_sum": "sum(times * n_docs)",
    }
    scored_df = rows_df.drop("links").join(
        aggregate(matched_df, "row_no", **score_exprs), "row_no", "left"
    )
    return unpack_rows(scored_df, **{name: f"nvl({name}, 0)" for name in score_exprs})


def groups_digest(alignment_col: str = "alignment") -> Column:
    """Return the SHA-256 of the groups serialized as ``a1,a2|b1;a3|b2,b3``.

    An alignment with no groups gives an empty string.
    """
    return map_values(_GroupSerializer().digest, alignment_col, "string")


def count_linked_pairs(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct linked id pairs, each packed into one integer, and their counts.

    In a long run of one character, the two tokenizers may never share a boundary. Such a group has
    billions of links but few distinct ids, so its counts are computed as an outer product instead
    of enumerating the links.
    """
    a_starts = offsets[:-1:2]
    b_starts = offsets[1::2]
    ends = offsets[2::2]
    b_sizes = ends - b_starts
    links_per_group = (b_starts - a_starts) * b_sizes
    large_groups = (links_per_group > MAX_PLAIN_LINKS).nonzero()[0]
    links_per_group[large_groups] = 0

    groups, indices = expand_ranges(0, links_per_group)
    a_indices, b_indices = np.divmod(indices, b_sizes.take(groups))
    a = tokens.take(a_starts.take(groups) + a_indices)
    b = tokens.take(b_starts.take(groups) + b_indices)
    partial_counts = [np.unique(_pack_pair(a, b), return_counts=True)]
    for group in large_groups:
        a, a_counts = np.unique(
            tokens[a_starts[group] : b_starts[group]], return_counts=True
        )
        b, b_counts = np.unique(
            tokens[b_starts[group] : ends[group]], return_counts=True
        )
        partial_counts.append(
            (_pack_pair(a[:, None], b).ravel(), np.outer(a_counts, b_counts).ravel())
        )
    if len(partial_counts) == 1:
        return partial_counts[0]

    pairs, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    distinct_pairs, indices = np.unique(pairs, return_inverse=True)
    total_counts = np.zeros(len(distinct_pairs), np.int64)
    np.add.at(total_counts, indices, counts)
    return distinct_pairs, total_counts


def _pack_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << ID_BITS) + ~b


def _compute_links(alignments: pa.Array) -> pa.Array:
    sizes, pair_counts = [], []
    for tokens in (unpack_tokens(packed.as_py()) for packed in alignments):
        offsets = side_offsets(tokens)
        n_b = np.count_nonzero(tokens < 0)
        pair_counts.append(count_linked_pairs(tokens, offsets))
        sizes.append(
            (len(tokens) - n_b, n_b, len(offsets) // 2, pair_counts[-1][1].sum())
        )

    pairs, counts = map(np.concatenate, zip(*pair_counts, strict=True))
    ids = (pairs >> ID_BITS).astype(np.int32), pairs.astype(np.int32)
    links = pa.ListArray.from_arrays(
        sizes_to_offsets([len(doc_pairs) for doc_pairs, _ in pair_counts]).astype(
            np.int32
        ),
        pa.StructArray.from_arrays([*ids, counts], [*PAIR_COLUMNS, "times"]),
    )
    return pa.StructArray.from_arrays(
        [*np.array(sizes, np.int64).T, links], [*SIZE_COLUMNS, "links"]
    )


def _broadcast_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return a power-of-two count reached by at most ``max_pairs`` pairs, or 0 if all pairs fit."""
    histogram = aggregate(
        counts_df, "length(bin(n_docs)) AS bits", pairs="count(*)"
    ).collect()
    for bits, n_pairs in sorted(histogram, reverse=True):
        max_pairs -= n_pairs
        if max_pairs < 0:
            return 1 << bits
    return 0


class _GroupSerializer:
    """Serializes groups using a lookup table of ``<id>,`` strings, left-padded to a fixed width."""

    def __init__(self) -> None:
        self.table = np.empty((0, 0), np.uint8)

    def digest(self, packed: bytes | None) -> str:
        tokens = unpack_tokens(packed)
        if not len(tokens):
            return ""
        ids = np.maximum(tokens, ~tokens)
        offsets = side_offsets(tokens)
        if ids.max() >= len(self.table):
            table_size = 2 * int(ids.max()) + 1
            entries = (
                f"{token},".rjust(len(f"{table_size:7},"), "\0")
                for token in range(table_size)
            )
            self.table = np.frombuffer("".join(entries).encode(), np.uint8).reshape(
                table_size, -1
            )

        serialized = self.table.take(ids, axis=0)
        delimiters = serialized[:, -1]
        delimiters[offsets[1::2] - 1], delimiters[offsets[2::2] - 1], delimiters[-1] = (
            ord("|"),
            ord(";"),
            0,
        )
        return hashlib.sha256(serialized.tobytes().translate(None, b"\0")).hexdigest()
