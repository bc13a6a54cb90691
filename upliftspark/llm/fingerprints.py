"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

Each word shingle is hashed once and assigned to a bin by that hash. Each bin keeps its minimum hash
(one permutation hashing; Li, Owen and Zhang, NIPS 2012). An empty bin is filled from the first
non-empty bin in its own random probe sequence (optimal densification; Shrivastava, ICML 2017). The
probability that two texts match in a bin then equals their Jaccard similarity.

Only the low bits of each bin are stored (b-bit MinHash; Li and König, WWW 2010). This introduces
random collisions, which ``estimate_jaccard`` corrects for.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from upliftspark.llm.batches import map_texts
from upliftspark.llm.words import BASE, WordHasher, mix64

WORD_BITS = 64
EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class FingerprintSettings:
    """Settings for a fingerprint of ``bins`` bins with ``bits`` bits each (128 bytes by default).

    With the defaults, the standard error of a similarity estimate is at most 0.035. Fingerprints
    are only comparable if they were computed with the same settings.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        is_word_aligned = self.bins > 0 and self.bins * self.bits % WORD_BITS == 0
        if (
            self.shingle_words < 1
            or self.bits not in (1, 2, 4, 8, 16)
            or not is_word_aligned
        ):
            raise ValueError(f"Out of range: {self}")


def with_fingerprint(
    docs: DataFrame,
    settings: FingerprintSettings = FingerprintSettings(),
    text_column: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each full text as an array of 64-bit words, without a shuffle.

    Case and punctuation are ignored. A text shorter than a shingle is treated as a single shingle.
    A text with no words matches only its exact duplicates, and null is treated as an empty string.
    Fingerprints are deterministic and have a fixed size regardless of text length. Duplicate rows
    are preserved, empty input gives empty output, and an existing ``output`` column is overwritten.
    """
    return docs.withColumn(
        output, map_texts(Sketcher(settings).fingerprints, text_column, "array<long>")
    )


def estimate_jaccard(
    left: Column | str,
    right: Column | str,
    settings: FingerprintSettings = FingerprintSettings(),
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
    low_bit_mask = np.uint64((2**WORD_BITS - 1) // (2**settings.bits - 1)).view(
        np.int64
    )

    def count_mismatches(left_word: Column, right_word: Column) -> Column:
        diff_bits = left_word.bitwiseXOR(right_word)
        for step in range(settings.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 1 << step))
        return bit_count(diff_bits.bitwiseAND(lit(int(low_bit_mask)).cast("long")))

    mismatches = aggregate(
        zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
    )
    expected_if_disjoint = settings.bins * (1 - 0.5**settings.bits)
    estimate = 1 - mismatches / expected_if_disjoint
    return when(estimate < 0, 0.0).otherwise(estimate)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(
        fingerprint, lambda word: lpad(F.hex(word), WORD_BITS // 4, "0")
    )
    return lower(array_join(hex_words, ""))


def compare_edits(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Compare each row's ``edited_text`` with its stored ``fingerprint``.

    Adds ``edited_fingerprint`` and ``near_edited``, the estimated Jaccard similarity to the
    original. The original text is not required. Edge cases are handled as in ``with_fingerprint``.
    """
    edited_df = with_fingerprint(docs, settings, "edited_text", "edited_fingerprint")
    return edited_df.withColumn(
        "near_edited", estimate_jaccard("fingerprint", "edited_fingerprint", settings)
    )


class Sketcher:
    """Computes fingerprints for batches of texts on the executors."""

    def __init__(self, settings: FingerprintSettings) -> None:
        self.settings = settings
        self.hasher = WordHasher()

    def fingerprints(self, texts: list[str]) -> pa.Array:
        packed = self.pack(self.densify(self.minima(texts)))
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * packed.shape[1]
        return pa.ListArray.from_arrays(offsets, packed.ravel().view(np.int64))

    def minima(self, texts: list[str]) -> np.ndarray:
        """Return the minimum shingle hash per text and bin, or ``EMPTY_BIN`` if there is none."""
        shingles = self.hasher.shingles(
            texts, self.settings.shingle_words, keep_short=True
        )
        shingle_counts = np.diff(shingles.offsets)
        wordless_indices = np.flatnonzero(shingle_counts == 0)
        fallback_hashes = [
            xxhash.xxh3_64_intdigest(texts[i].encode()) for i in wordless_indices
        ]
        hashes = np.minimum(
            np.append(shingles.hashes, np.array(fallback_hashes, np.uint64)),
            EMPTY_BIN - 1,
        )
        text_indices = np.append(
            np.repeat(np.arange(len(texts)), shingle_counts), wordless_indices
        )

        bins = self.settings.bins
        flat_indices = text_indices * bins + (
            (hashes >> 32) * np.uint64(bins) >> 32
        ).view(np.int64)
        minima = np.full(len(texts) * bins, EMPTY_BIN, np.uint64)
        np.minimum.at(minima, flat_indices, hashes)
        return minima.reshape(len(texts), bins)

    def densify(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin in place from the first non-empty bin in its probe sequence."""
        bin_indices = np.arange(self.settings.bins)
        for row in minima:
            row[:] = row[
                self.probes[bin_indices, self._attempts[row != EMPTY_BIN].min(axis=0)]
            ]
        return minima

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each bin into 64-bit words.

        Each value is first salted with its bin index and rehashed. A short text repeats the same
        value in many bins, so without the salt a single collision would affect all of them.
        """
        bins = self.settings.bins
        bits = self.settings.bits
        salted = mix64(minima + np.arange(bins, dtype=np.uint64) * np.uint64(BASE))
        low_bits = (salted & np.uint64(2**bits - 1)).reshape(
            len(minima), -1, WORD_BITS // bits
        )
        return (low_bits << np.arange(0, WORD_BITS, bits, dtype=np.uint64)).sum(axis=2)

    @cached_property
    def probes(self) -> np.ndarray:
        """Probe sequences: row ``i`` lists all bins in bin ``i``'s probe order, itself first."""
        bins = self.settings.bins
        sort_keys = mix64(
            np.arange(1, bins * bins + 1, dtype=np.uint64) * np.uint64(BASE)
        )
        sort_keys = sort_keys.reshape(bins, bins)
        np.fill_diagonal(sort_keys, 0)
        return np.argsort(sort_keys, axis=1)

    @cached_property
    def _attempts(self) -> np.ndarray:
        """Inverse of ``probes``: row ``j`` holds bin ``j``'s position in each probe sequence."""
        dtype = np.min_scalar_type(self.settings.bins - 1)
        return np.ascontiguousarray(np.argsort(self.probes, axis=1).T, dtype)
