"""Detect benchmark items in documents using SimHash over sliding windows.

A window has as many shingles as the item it is compared with, and can start at any word. It is a
candidate if its SimHash is within a Hamming radius of the item's. Multi-index hashing (Norouzi et
al., CVPR 2012) retrieves all candidates. A candidate is a match if its exact weighted similarity to
the item meets the threshold.

Shingles are weighted by letter count, so sequences of short, common words contribute least.
Similarity is the weight shared by the window and the item, divided by the larger total weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2, struct

from upliftspark.functions.sql import aggregate, with_columns
from upliftspark.llm.batches import (
    expand_ranges,
    map_texts,
    sizes_to_offsets,
    iter_text_batches,
)
from upliftspark.llm.frames import salted_join, row_hash, split_by_keys, unpack_rows
from upliftspark.llm.words import Shingles, WordHasher, mix64
from upliftspark.sources.tables import stored

BITS = 128
VOTE_SCALE = 8
FIXED_POINT = 1_024
WINDOWS_AT_ONCE = 4_096
MAX_SCREEN_WORDS = 1 << 23

MATCHES = "array<struct<item_id: long, similarity: double>>"
SKETCH = "struct<hashes: array<long>, weights: array<long>, fingerprint: array<long>>"
FOUND = pa.schema(
    {"digest": pa.string(), "item_id": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for benchmark decontamination.

    ``recall`` is the probability of detecting a window whose similarity equals ``threshold``. More
    similar windows have higher recall. ``bytes_per_index`` limits the benchmark text indexed per
    task and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bytes_per_index: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def radius(self) -> int:
        """The smallest Hamming radius that achieves the target recall.

        Each shingle contributes the square root of its weight, so the cosine of two texts' feature
        vectors is at least their similarity. Each bit differs with probability angle / pi
        (Charikar, 2002).
        """
        p_flip = math.acos(self.threshold) / math.pi
        pmf = (
            math.comb(BITS, n) * p_flip**n * (1 - p_flip) ** (BITS - n)
            for n in range(BITS)
        )
        return sum(cdf < self.recall for cdf in accumulate(pmf))


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text: str = "text",
) -> DataFrame:
    """Add ``matches``: the ``item_id`` and best ``similarity`` of each matched item, sorted by id.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Documents are shingled in one pass
    regardless of its size. If it fits in one index, the index is broadcast to avoid a shuffle.

    Long documents are searched in full, and a document shorter than an item is a single window.
    Documents and items that are null or shorter than one shingle never match. Duplicate items count
    once; duplicate documents each get a result. An empty benchmark produces no matches, empty input
    produces empty output, and an existing ``matches`` column is overwritten.
    """
    return unpack_rows(
        _search(docs, benchmark, settings, text), matches="array_sort(matches)"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text: str = "text",
) -> DataFrame:
    """Return the rows for which ``find_benchmark_items`` finds no matches, unchanged."""
    return unpack_rows(
        _search(docs, benchmark, settings, text).filter("size(matches) = 0")
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings, text: str
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``matches``.

    Benchmark items are fingerprinted once, on the executors.
    """
    hasher = WordHasher()

    def compute_sketches(texts: list[str]) -> list[tuple]:
        hashes, weights, offsets = shingles = hasher.shingles(
            texts, settings.shingle_words
        )
        per_text = (
            np.split(values.view(np.int64), offsets[1:-1])
            for values in (hashes, weights)
        )
        fingerprints = compute_simhashes(shingles, offsets[:-1], offsets[1:]).view(
            np.int64
        )
        return list(zip(*per_text, fingerprints, strict=True))

    items = benchmark.selectExpr("BIGINT(item_id)", "STRING(text)").distinct()
    items = items.withColumn("sketch", map_texts(compute_sketches, "text", SKETCH))
    items = items.selectExpr("item_id", "octet_length(text) AS bytes", "sketch.*")
    items = stored(items, "benchmark").filter("size(hashes) > 0")
    (total_bytes,) = aggregate(items, size="nvl(sum(bytes), 0)").first()

    rows = docs.select(struct("*").alias("row"), col(text).cast("string").alias("text"))
    if total_bytes <= settings.bytes_per_index:
        index = _ItemIndex(items.toArrow(), settings, hasher)
        return rows.withColumn("matches", map_texts(index.matches, "text", MATCHES))

    matches = _search_benchmark_shards(
        rows, items, math.ceil(total_bytes / settings.bytes_per_index), settings
    )
    digest = sha2(col(text).cast("string"), 256).alias("digest")
    rows = docs.select(
        struct("*").alias("row"), digest, expr(row_hash(docs)).alias("spread")
    )
    candidates, clean_rows = split_by_keys(rows, matches, "digest")
    rows = salted_join(candidates, matches, "digest", "left").unionByName(
        clean_rows, True
    )
    return with_columns(rows, matches="nvl(matches, array())")


def _search_benchmark_shards(
    rows: DataFrame, items: DataFrame, parts: int, settings: DecontaminationSettings
) -> DataFrame:
    """Return ``matches`` and the row count (``group_size``) per contaminated text ``digest``.

    A size-capped Bloom filter selects the distinct texts with a candidate window. Only those are
    shuffled, in equal-sized blocks that are searched against the index of each benchmark shard.
    """
    is_candidate = map_texts(
        _ShingleBloomFilter(items, settings).has_window, "text", "boolean"
    )
    candidates = aggregate(rows.filter(is_candidate), "text", group_size="count(*)")
    candidates = stored(with_columns(candidates, digest="sha2(text, 256)"), "suspects")
    (total_bytes,) = aggregate(
        candidates, size="nvl(sum(octet_length(text)), 1)"
    ).first()
    num_blocks = math.ceil(total_bytes / settings.bytes_per_index)
    hasher = WordHasher()

    def search_shard(texts: pa.Table, shard: pa.Table) -> pa.Table:
        index = _ItemIndex(shard, settings, hasher)
        records = []
        for span, batch in iter_text_batches(texts["text"].combine_chunks()):
            for digest, matches in zip(
                texts["digest"][span], index.matches(batch), strict=True
            ):
                records += [(digest.as_py(), *match) for match in matches]
        return pa.Table.from_struct_array(pa.array(records, pa.struct(FOUND)))

    texts = with_columns(candidates, block=f"pmod(hash(digest), {num_blocks})")
    items = with_columns(items, part=f"pmod(hash(item_id, fingerprint), {parts})")
    texts = with_columns(texts, part=f"explode(sequence(0, {parts - 1}))").groupBy(
        "part", "block"
    )
    items = with_columns(items, block=f"explode(sequence(0, {num_blocks - 1}))")
    matched = texts.cogroup(items.groupBy("part", "block")).applyInArrow(
        lambda block, shard: search_shard(block, shard),
        "digest string, item_id long, similarity double",
    )
    matched = aggregate(
        matched, "digest", matches="collect_list(struct(item_id, similarity))"
    )
    return stored(
        matched.join(candidates.select("digest", "group_size"), "digest"),
        "contaminated",
    )


def compute_simhashes(
    shingles: Shingles, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each shingle range's SimHash as two 64-bit words, using prefix sums of bit votes."""
    min_start = starts.min(initial=len(shingles.hashes))
    coverage_deltas = np.zeros(ends.max(initial=min_start) - min_start + 1, np.int32)
    np.add.at(coverage_deltas, starts - min_start, 1)
    np.add.at(coverage_deltas, ends - min_start, -1)
    covered = min_start + np.flatnonzero(np.cumsum(coverage_deltas))

    hashes = shingles.hashes[covered]
    bits = np.unpackbits(
        np.stack([hashes, mix64(hashes)], axis=1).view(np.uint8), axis=1
    )
    vote_weights = np.rint(
        VOTE_SCALE * np.sqrt(shingles.weights[covered, None])
    ).astype(np.int32)
    votes = np.zeros((len(covered) + 1, BITS), np.int32)
    votes[1:] = (2 * bits.view(np.int8) - 1) * vote_weights
    np.cumsum(votes, axis=0, out=votes)
    offsets = np.searchsorted(covered, starts)
    return np.packbits(
        votes[offsets + ends - starts] - votes[offsets] > 0, axis=1
    ).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within ``radius`` bits of a query that has the same size.

    Each fingerprint, a row of 64-bit words, is split into more than ``radius / 2`` blocks. By the
    pigeonhole principle, a match differs by at most one bit in some block, so it is enough to index
    each block with its one-bit variants.
    """

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int
    ) -> None:
        self.fingerprints = fingerprints
        self.sizes = sizes
        self.radius = radius
        self.tables = []
        num_blocks = radius // (2 * fingerprints.shape[1]) + 1
        size_keys = mix64(sizes.astype(np.uint64))
        for word, values in enumerate(fingerprints.T):
            for low, high in pairwise(
                64 * block // num_blocks for block in range(num_blocks + 1)
            ):
                mask = np.uint64((1 << high) - (1 << low))
                flip_masks = np.array(
                    [0, *(1 << bit for bit in range(low, high))], np.uint64
                )
                keys = ((values & mask ^ size_keys)[:, None] ^ flip_masks).ravel()
                order = np.argsort(keys)
                keys, starts = np.unique(keys[order], return_index=True)
                postings = (order // len(flip_masks)).astype(np.int32)
                self.tables.append(
                    (word, mask, keys, np.append(starts, len(order)), postings)
                )

    def search(
        self, queries: np.ndarray, sizes: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (distance, query index, fingerprint index) tuples, sorted by distance."""
        matches = set()
        size_keys = mix64(sizes.astype(np.uint64))
        for word, mask, keys, starts, postings in self.tables:
            query_keys = queries[:, word] & mask ^ size_keys
            left, right = (
                starts[keys.searchsorted(query_keys, side)]
                for side in ("left", "right")
            )
            query_idx, posting_idx = expand_ranges(left, right - left)
            item_idx = postings[posting_idx]
            diff_bits = queries.take(query_idx, axis=0) ^ self.fingerprints.take(
                item_idx, axis=0
            )
            distances = sum(np.bitwise_count(diff_bits).T)
            is_match = (distances <= self.radius) & (
                sizes[query_idx] == self.sizes[item_idx]
            )
            matches.update(
                zip(
                    *(
                        arr[is_match].tolist()
                        for arr in (distances, query_idx, item_idx)
                    )
                )
            )
        return sorted(matches)


class _ItemIndex:
    """In-memory search index over the fingerprints and shingles of benchmark items."""

    def __init__(
        self, items: pa.Table, settings: DecontaminationSettings, hasher: WordHasher
    ) -> None:
        self.settings = settings
        self.hasher = hasher
        self.ids = items["item_id"].to_pylist()
        columns = [
            items[name].combine_chunks()
            for name in ("hashes", "weights", "fingerprint")
        ]
        hashes, weights, fingerprints = (
            column.flatten().to_numpy() for column in columns
        )
        sizes = columns[0].value_lengths().to_numpy()
        self.shingles = Shingles(
            hashes.view(np.uint64), weights, sizes_to_offsets(sizes)
        )
        self.sizes = sorted(set(sizes.tolist()))
        fingerprints = fingerprints.view(np.uint64).reshape(-1, BITS // 64)
        self.index = HammingIndex(fingerprints, sizes, settings.radius)

        self.known = np.sort(self.shingles.hashes)
        self.slot_mask = np.uint64((8 << len(self.known).bit_length()) - 1)
        self.is_slot_used = np.zeros(int(self.slot_mask) + 1, bool)
        self.is_slot_used[self.known & self.slot_mask] = True

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        shingles = self.hasher.shingles(texts, self.settings.shingle_words)
        windows = _iter_candidate_windows(
            shingles, self._is_known(shingles.hashes), self.sizes, self.settings
        )
        get_item_weights = cache(
            lambda item: _sum_shingle_weights(
                self.shingles, *self.shingles.offsets[item : item + 2]
            )
        )
        best_scores = [Counter() for _ in texts]
        for sizes, text_idx, starts, ends in windows:
            for _, idx, item in self.index.search(
                compute_simhashes(shingles, starts, ends), sizes
            ):
                scores = best_scores[text_idx[idx]]
                if scores[item] < 1:
                    similarity = _similarity(
                        _sum_shingle_weights(shingles, starts[idx], ends[idx]),
                        get_item_weights(item),
                    )
                    if similarity >= max(self.settings.threshold, scores[item]):
                        scores[item] = similarity
        return [
            [(self.ids[item], score) for item, score in scores.items()]
            for scores in best_scores
        ]

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        """Flag the shingles that occur in any item. A sparse bitmap avoids most binary searches."""
        is_known = self.is_slot_used.take((hashes & self.slot_mask).view(np.int64))
        candidates = np.flatnonzero(is_known)
        nearest = self.known.take(
            np.searchsorted(self.known, hashes[candidates]), mode="clip"
        )
        is_known[candidates] = nearest == hashes[candidates]
        return is_known


class _ShingleBloomFilter:
    """A Bloom filter of all benchmark shingles. Its false positive rate rises as it fills up."""

    SHIFTS = (40, 46, 52, 58)

    def __init__(self, items: DataFrame, settings: DecontaminationSettings) -> None:
        self.settings = settings
        self.hasher = WordHasher()
        num_shingles, self.sizes = aggregate(
            items,
            count="sum(size(hashes))",
            sizes="array_sort(collect_set(size(hashes)))",
        ).first()
        self.words = np.zeros(
            min(1 << num_shingles.bit_length(), MAX_SCREEN_WORDS), np.int64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, INT(shiftright(h, {shift}) & 63))" for shift in self.SHIFTS
        )
        words = aggregate(
            items.selectExpr("explode(hashes) AS h"),
            f"h & {len(self.words) - 1} AS word",
            bits=f"bit_or({mask_expr})",
        ).toArrow()
        self.words[words["word"].to_numpy()] = words["bits"].to_numpy()

    def has_window(self, texts: list[str]) -> np.ndarray:
        shingles = self.hasher.shingles(texts, self.settings.shingle_words)
        hashes = shingles.hashes.view(np.int64)
        masks = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in self.SHIFTS]
        )
        might_contain = self.words[hashes & (len(self.words) - 1)] & masks == masks
        has_window = np.zeros(len(texts), bool)
        for _, text_idx, _, _ in _iter_candidate_windows(
            shingles, might_contain, self.sizes, self.settings
        ):
            has_window[text_idx] = True
        return has_window


def _iter_candidate_windows(
    shingles: Shingles,
    is_known: np.ndarray,
    sizes: list[int],
    settings: DecontaminationSettings,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of candidate windows as (item sizes, text indices, starts, ends).

    A window's weighted overlap with the whole benchmark is an upper bound on its overlap with any
    one item. Windows whose bound is below the threshold are pruned before fingerprinting.
    """
    threshold = math.floor(settings.threshold * FIXED_POINT)
    margin_cumsum = sizes_to_offsets(
        shingles.weights * (is_known * FIXED_POINT - threshold)
    )
    text_starts = shingles.offsets[:-1]
    text_ends = shingles.offsets[1:]
    is_candidate = (margin_cumsum[text_ends] >= margin_cumsum[text_starts]) & (
        text_ends > text_starts
    )
    full_text_starts = text_starts[is_candidate]
    lengths = (text_ends - text_starts)[is_candidate]

    pending = []
    for size in sizes:
        sliding_starts = np.flatnonzero(margin_cumsum[size:] >= margin_cumsum[:-size])
        for starts in (sliding_starts, full_text_starts[lengths < size]):
            for offset in range(0, len(starts), WINDOWS_AT_ONCE):
                pending.append((size, starts[offset : offset + WINDOWS_AT_ONCE]))
                if sum(len(chunk) for _, chunk in pending) >= WINDOWS_AT_ONCE:
                    yield _filter_windows_within_texts(pending, shingles.offsets)
                    pending = []
    if pending:
        yield _filter_windows_within_texts(pending, shingles.offsets)


def _filter_windows_within_texts(
    windows: list[tuple], offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter (size, starts) pairs to windows that fit in one text or fully cover a shorter one."""
    sizes = np.concatenate([np.full(len(starts), size) for size, starts in windows])
    starts = np.concatenate([starts for _, starts in windows])
    text_idx = np.searchsorted(offsets[1:], starts, "right")
    ends = np.minimum(starts + sizes, offsets[text_idx + 1])
    is_valid = (ends == starts + sizes) | (starts == offsets[text_idx])
    return sizes[is_valid], text_idx[is_valid], starts[is_valid], ends[is_valid]


def _sum_shingle_weights(shingles: Shingles, start: int, end: int) -> Counter:
    """Return the total weight of each distinct shingle in a range."""
    totals = Counter()
    hashes = shingles.hashes[start:end].tolist()
    weights = shingles.weights[start:end].tolist()
    for shingle, weight in zip(hashes, weights, strict=True):
        totals[shingle] += weight
    return totals


def _similarity(window: Counter, item: Counter) -> float:
    return (window & item).total() / max(window.total(), item.total())
