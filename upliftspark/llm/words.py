"""Tokenize a batch of texts into words and word shingles, as arrays of 64-bit hashes.

A word is a sequence of letters, digits and combining marks, compared case-insensitively. In scripts
written without spaces, each character is a word.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cached_property
from typing import NamedTuple

import numpy as np
import regex

from upliftspark.llm.batches import expand_ranges, sizes_to_offsets

WORD_CHARACTERS = r"[\p{L}\p{N}\p{M}]+"
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+"
)

# An odd polynomial hash base, and a flag bit above all code points for single-character words.
BASE = 0x9E3779B97F4A7C15
SINGLE_CHAR_WORD_FLAG = 1 << 21

# Longer texts are hashed in chunks that end at a space, to bound the size of temporary arrays.
CHARS_AT_ONCE = 1 << 19


class Words(NamedTuple):
    """Hashed words for a batch of texts. Text ``i`` maps to ``offsets[i]:offsets[i + 1]``.

    ``starts`` are code point offsets into the newline-joined texts.
    """

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class Shingles(NamedTuple):
    """Hashed shingles for a batch of texts. Text ``i`` maps to ``offsets[i]:offsets[i + 1]``.

    ``weights`` are character counts.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_unicode_table() -> str:
    """Return a string of all characters indexed by code point, with surrogates replaced by NUL."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0
    return code_points.tobytes().decode("utf-32-le")


class WordHasher:
    """Hashes words using lookup tables that are built lazily, once per task."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def words(self, texts: list[str]) -> Words:
        joined = "\n".join(texts) + " "
        chunks = []
        start = 0
        while start < len(joined):
            end = joined.find(" ", min(start + CHARS_AT_ONCE, len(joined) - 1)) + 1
            chunks.append(self._words_in(joined[start:end], start))
            start = end
        hashes, starts, lengths = map(np.concatenate, zip(*chunks, strict=True))
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return Words(hashes, starts, lengths, np.searchsorted(starts, text_starts))

    def shingles(
        self, texts: list[str], size: int, keep_short: bool = False
    ) -> Shingles:
        """Return all ``size``-word shingles after NFKC normalisation and case folding.

        With ``keep_short``, a text with at least one word but fewer than ``size`` is one shingle.
        """
        words = self.words(
            [unicodedata.normalize("NFKC", text).casefold() for text in texts]
        )
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - size + 1, (word_counts > 0) & keep_short
        )
        text_indices, first_word = expand_ranges(words.offsets[:-1], shingle_counts)
        shingle_sizes = np.minimum(word_counts, size)[text_indices]

        hashes = np.zeros(len(first_word), np.uint64)
        for offset in range(size):
            hashes *= np.uint64(BASE)
            hashes += words.hashes.take(first_word + offset, mode="clip") * (
                offset < shingle_sizes
            )
        cumulative_chars = sizes_to_offsets(words.lengths)
        weights = (
            cumulative_chars[first_word + shingle_sizes] - cumulative_chars[first_word]
        )
        return Shingles(mix64(hashes), weights, sizes_to_offsets(shingle_counts))

    def _words_in(self, chunk: str, offset: int) -> tuple[np.ndarray, ...]:
        """Hash each word in ``chunk`` using the difference of two polynomial hash prefix sums."""
        char_codes = self._letters.take(
            np.frombuffer(f" {chunk}".encode("utf-32-le"), np.uint32)
        )
        in_word = char_codes != 0
        is_joinable = in_word & (char_codes < SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(in_word[1:] & is_boundary)
        ends = np.flatnonzero(in_word[:-1] & is_boundary)

        self._reserve(len(char_codes))
        prefix_sums = char_codes * self._powers[: len(char_codes)]
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )
        return hashes, starts + offset, ends - starts

    @cached_property
    def _letters(self) -> np.ndarray:
        """Lookup table from code point to lowercase code point, or 0 for non-word characters."""
        characters = build_unicode_table()
        code_points = np.arange(len(characters), dtype=np.uint32)
        for uppercase_match in regex.finditer(
            r"\p{Changes_When_Lowercased}", characters
        ):
            code_points[uppercase_match.start()] = ord(uppercase_match[0].lower()[0])
        for match in regex.finditer(UNSPACED_SCRIPTS, characters):
            code_points[match.start() : match.end()] |= SINGLE_CHAR_WORD_FLAG
        lookup = np.zeros_like(code_points)
        for match in regex.finditer(WORD_CHARACTERS, characters):
            lookup[match.start() : match.end()] = code_points[
                match.start() : match.end()
            ]
        return lookup

    def _reserve(self, length: int) -> None:
        if len(self._powers) < length:
            self._powers = np.cumprod(np.full(length, BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(length, pow(BASE, -1, 2**64), np.uint64)
            )
