"""Executor-side code for large fits: bin and bit-pack rows, then build residual histograms.

A row's bin indices are stored as bit fields in a few 16-bit words. Aggregating by whole word and
then by field costs each row one addition per word rather than one per feature.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# Serialize this module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With more bits in use, the histogram of one word would not fit in the CPU cache.
WORD_BITS = 11
BLOCK_ROWS = 2**16

# Python starts with fewer frozen objects than this; a worker has many more after gc.freeze().
MIN_FROZEN_OBJECTS = 10_000

# The root is node 1, and the children of node n are 2n and 2n + 1. Node IDs must fit in a byte.
MAX_DEPTH = 7

# The word, shift and bit width of a feature's bin index.
BitField = tuple[int, int, int]
# A node ID, and the word, mask and bound of its split. Rows above the bound go right.
SplitRule = tuple[int, int, int, int]
# A tree's split rules, parents first, and the margin contribution for rows ending at each node.
Tree = tuple[Sequence[SplitRule], np.ndarray]
# Columnar arrays whose last axis indexes the rows.
Block = tuple[np.ndarray, ...]


def assign_bit_fields(thresholds: Sequence[np.ndarray]) -> list[BitField]:
    """Assign each feature a bit field, using first-fit decreasing by width."""
    widths = [len(edges).bit_length() for edges in thresholds]
    used_bits, fields = [0] * len(widths), {}
    for feature, width in sorted(enumerate(widths), key=lambda pair: -pair[1]):
        word = next(
            word for word, bits in enumerate(used_bits) if bits + width <= WORD_BITS
        )
        fields[feature] = (word, used_bits[word], width)
        used_bits[word] += width
    return [fields[feature] for feature in range(len(widths))]


def pack(
    values: np.ndarray, thresholds: Sequence[np.ndarray], fields: Sequence[BitField]
) -> np.ndarray:
    """Pack each row's bins into words. A value's bin is the number of thresholds below it."""
    if not np.isfinite(values).all():
        raise ValueError("Model inputs must not be null, NaN or infinite")
    words = np.zeros((len(values), max(fields)[0] + 1), np.uint16)
    for column, edges, (word, shift, _) in zip(
        values.T, thresholds, fields, strict=True
    ):
        words[:, word] |= (np.searchsorted(edges, column) << shift).astype(np.uint16)
    return words


def blocks_of(packed: Iterable[bytes], words: int, spans: int) -> Iterator[Block]:
    """Convert packed rows into columnar blocks of words, labels and sample masks."""
    rows = np.frombuffer(b"".join(packed), np.uint16).reshape(-1, words + 1 + spans)
    for start in range(0, len(rows), BLOCK_ROWS):
        columns = rows[start : start + BLOCK_ROWS].T.copy()
        yield columns[:words], columns[words].astype(np.uint8), columns[words + 1 :]


def with_margins(block: Block, trees: Sequence[Tree], span_idx: int) -> Block:
    """Return the block with margins from ``trees`` and only the sample masks of the given span."""
    words, labels, sample_masks = block
    return (
        words,
        labels,
        sample_masks[span_idx],
        _add_trees(np.zeros(len(labels)), words, trees),
    )


def sum_by_bin(
    blocks: Iterable[Block],
    fields: Sequence[BitField],
    positive_weight: float,
    recent: Sequence[Tree],
    is_first: bool,
    rules: Sequence[SplitRule],
    nodes: Sequence[int],
) -> Iterator[np.ndarray]:
    """Build histograms of the current tree's sampled rows that ``rules`` route to ``nodes``.

    ``recent`` holds the completed trees of the current span, which the blocks' margins exclude.
    For each node and each bin of each feature, the result holds the negative and positive label
    counts and the weighted sums of residuals and squared residuals.
    """
    _freeze_gc()
    word_widths = {word: shift + width for word, shift, width in sorted(fields)}
    sums = [np.zeros((3, len(nodes) * 2 << width)) for width in word_widths.values()]
    group_offsets = np.zeros(max(nodes) + 1, np.intp)
    group_offsets[nodes] = 2 * np.arange(len(nodes))
    for words, labels, sample_masks, margins in blocks:
        leaf_ids = _route_to_leaves(words, rules)
        in_nodes = np.logical_or.reduce([leaf_ids == node for node in nodes])
        rows = np.flatnonzero(in_nodes & (sample_masks & (1 << len(recent)) > 0))
        words = words.take(rows, axis=1)
        labels = labels.take(rows)
        margins = _add_trees(margins.take(rows), words, recent)
        signs = 2.0 * labels - 1
        residuals = signs if is_first else 4 * signs / (1 + np.exp(2 * signs * margins))
        groups = group_offsets.take(leaf_ids.take(rows)) + labels
        terms = (residuals, residuals**2)
        for word, width in word_widths.items():
            buckets = groups << width | words[word]
            for total, term in zip(sums[word], (None, *terms), strict=True):
                total += np.bincount(buckets, term, len(total))

    word_hists, field_hists = [], {}
    for word_sums in sums:
        neg, pos = word_sums.reshape(3, len(nodes), 2, -1).transpose(2, 0, 1, 3)
        word_hists.append(
            np.stack([neg[0], pos[0], *neg[1:] + positive_weight * pos[1:]], 1)
        )
    for word, shift, width in sorted(set(fields), reverse=True):
        hist = word_hists[word].reshape(len(nodes), 4, 1 << width, 1 << shift)
        field_hists[word, shift, width], word_hists[word] = hist.sum(axis=3), hist.sum(
            axis=2
        )
    yield np.concatenate([field_hists[field] for field in fields], axis=2)


def _freeze_gc() -> None:
    """Freeze existing objects so the worker's GC does not rescan all modules after each task."""
    if gc.get_freeze_count() < MIN_FROZEN_OBJECTS:
        gc.freeze()


def _route_to_leaves(words: np.ndarray, rules: Sequence[SplitRule]) -> np.ndarray:
    """Return each row's leaf ID, selecting bottom-up between the results of a node's children."""
    leaf_ids = {}
    for node, word, mask, bound in reversed(rules):
        left = leaf_ids.pop(2 * node, 2 * node)
        right = leaf_ids.pop(2 * node + 1, 2 * node + 1)
        leaf_ids[node], offset = (words[word] & mask > bound).view(
            np.uint8
        ), right - left
        if isinstance(offset, np.ndarray):
            leaf_ids[node] *= offset
        leaf_ids[node] += left
    return leaf_ids[1] if rules else np.ones(words.shape[1], np.uint8)


def _add_trees(
    margins: np.ndarray, words: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    for rules, values in trees:
        margins += values.take(_route_to_leaves(words, rules))
    return margins
