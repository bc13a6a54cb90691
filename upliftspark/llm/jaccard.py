"""Jaccard similarity self-join on document word n-grams, using MinHash LSH banding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, sha2, struct, unhex

from upliftspark.functions.sql import aggregate, project
from upliftspark.llm.batches import map_texts, sizes_to_offsets, iter_text_batches
from upliftspark.llm.frames import split_by_keys
from upliftspark.llm.linking import (
    BlockSize,
    group_exact_duplicates,
    find_connected_components,
)
from upliftspark.llm.words import BASE, WordHasher, mix64
from upliftspark.sources.tables import stored


@dataclass(frozen=True)
class JaccardSettings:
    """LSH settings. ``recall`` is the minimum recall at ``threshold``; it rises with similarity."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256
    block: BlockSize = BlockSize()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(f"Out of range: {self}")

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` meeting ``recall``, maximizing rows to limit false positives."""
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            bands = (
                math.log1p(-self.recall) / math.log1p(-match_prob)
                if 0 < match_prob < 1
                else 1
            )
            if match_prob and math.ceil(bands) * rows <= self.max_hashes:
                return math.ceil(bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def find_jaccard_clusters(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates; return each document's id, ``n_links``, ``class_id`` and ``kept``.

    Two documents are linked if their MinHash signatures share a band and the exact Jaccard
    similarity of their n-gram sets meets the threshold. ``class_id`` is the smallest id in the
    connected component, and that document is marked ``kept``. Band hashes are shuffled to find
    candidates, then the candidates' texts are shuffled for verification.

    A text shorter than an n-gram is treated as a single n-gram. A text with no words, such as an
    empty string, matches only its exact duplicates, and a null text matches nothing. Rows with a
    null id are dropped. Rows sharing an id count as one document, using the text with the smallest
    digest. Long texts are not truncated, empty input gives empty output, and other columns are
    ignored.
    """
    texts_df = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
        unhex(sha2(col(text_column).cast("string"), 256)).substr(1, 16).alias("digest"),
    )
    hasher = _MinHasher(settings)
    sketch = struct(
        map_texts(hasher.band_hashes, "text", "array<long>").alias("bands"),
        octet_length("text").alias("payload_bytes"),
    )
    duplicate_groups = group_exact_duplicates(
        texts_df.select("id", "digest", sketch.alias("sketch"))
    )
    buckets_df = project(
        duplicate_groups.items,
        "id",
        "sketch.payload_bytes",
        bucket="explode(sketch.bands)",
    )
    clusters_df = find_connected_components(
        duplicate_groups, buckets_df, texts_df, hasher.verify, settings.block
    )
    is_canonical = (col("id") == col("class_id")).alias("kept")
    return clusters_df.select(
        col("id").alias(id_column), "n_links", "class_id", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``find_jaccard_clusters`` cluster, preserving all columns.

    If a retained id has several rows, the one whose text was compared is kept. All rows with a null
    id are kept. This step only shuffles rows whose id may be dropped or duplicated.
    """
    digest = sha2(col(text_column).cast("string"), 256)
    packed_df = docs.select(
        col(id_column).cast("long").alias("id"),
        struct(digest.isNull(), digest).alias("preference"),
        struct("*").alias("row"),
    )
    clusters_df = find_jaccard_clusters(docs, settings, id_column, text_column)
    duplicate_ids_df = aggregate(packed_df, "id", kept="count(*) > 1").filter("kept")
    affected_ids_df = stored(
        duplicate_ids_df.union(
            clusters_df.filter("NOT kept").select(id_column, "kept")
        ),
        "ids",
    )
    candidates_df, unaffected_df = split_by_keys(packed_df, affected_ids_df, "id")
    remaining_df = candidates_df.join(affected_ids_df.filter("NOT kept"), "id", "anti")
    deduplicated_df = aggregate(remaining_df, "id", row="min_by(row, preference)")
    return unaffected_df.select("row.*").union(deduplicated_df.select("row.*"))


class _MinHasher:
    """Computes LSH band hashes and verifies exact similarity within a tile, on the executors."""

    def __init__(self, settings: JaccardSettings) -> None:
        self.shingle_words = settings.shingle_words
        self.threshold = settings.threshold
        self.bands, self.rows = settings.banding()
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * np.uint64(BASE)
        )
        self.multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        self.hasher = WordHasher()

    def band_hashes(self, texts: list[str]) -> pa.Array:
        """Return each text's band hashes, or an empty list for a text with no words.

        Each odd multiplier defines a permutation of the 32-bit n-gram hashes.
        """
        shingles = self.hasher.shingles(texts, self.shingle_words, keep_short=True)
        has_words = np.diff(shingles.offsets) > 0
        starts = shingles.offsets[:-1][has_words]
        hashes = shingles.hashes.astype(np.uint32)
        permuted = np.empty_like(hashes)
        bands = np.empty((len(starts), self.bands), np.uint64)
        for band, multipliers in enumerate(self.multipliers):
            band_hash = np.full(len(starts), band + 1, np.uint64)
            for multiplier in multipliers:
                np.multiply(hashes, multiplier, out=permuted)
                band_hash = band_hash * np.uint64(BASE) + np.minimum.reduceat(
                    permuted, starts
                )
            bands[:, band] = band_hash
        offsets = sizes_to_offsets(has_words * self.bands).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, bands.ravel().view(np.int64))

    def verify(
        self, tile: pa.Table, pair_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        bands = pc.list_flatten(pc.struct_field(tile["sketch"], "bands")).to_numpy()
        candidate_mask = np.zeros_like(pair_mask)
        for band in bands.reshape(len(tile), self.bands).T.copy():
            candidate_mask |= band[:, None] == band
        candidate_mask &= pair_mask

        ngram_sets, vocab_size = self._numbered_sets(tile["text"].combine_chunks())
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        in_row = np.zeros(vocab_size, bool)
        for row in np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(candidate_mask[row])
            in_row[ngram_sets[row]] = True
            is_shared = in_row.take(np.concatenate([ngram_sets[i] for i in candidates]))
            in_row[ngram_sets[row]] = False
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int32
            )
            yield row, candidates[
                overlap / (sizes[row] + sizes[candidates] - overlap) >= self.threshold
            ]

    def _numbered_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], int]:
        """Return each text's distinct n-grams as zero-based ids, and the vocabulary size."""
        ngram_sets = []
        for _, batch in iter_text_batches(texts):
            shingles = self.hasher.shingles(batch, self.shingle_words, keep_short=True)
            ngram_sets += map(
                np.unique, np.split(shingles.hashes, shingles.offsets[1:-1])
            )
        vocab, ngram_ids = np.unique(np.concatenate(ngram_sets), return_inverse=True)
        return np.split(
            ngram_ids, sizes_to_offsets([len(ngrams) for ngrams in ngram_sets])[1:-1]
        ), len(vocab)
