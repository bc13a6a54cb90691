"""License detection by matching digests of normalized text.

Normalization removes case, punctuation, layout, list numbers and copyright statements, and
standardizes spelling variants. Each normalized document is hashed in full and joined to the digests
of known licenses, as is every span of complete lines or sentences with the same first word and word
count as a known license. Matching is exact, so changing a word prevents a match: "not licensed
under the MIT License" does not count as MIT.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from upliftspark.functions.sql import aggregate, project, struct
from upliftspark.llm.batches import expand_ranges, map_texts, sizes_to_offsets
from upliftspark.llm.expressions import let, prefix_maxima
from upliftspark.llm.license_texts import iter_license_texts
from upliftspark.llm.words import WordHasher
from upliftspark.runtime import collect_bounded, create_small_dataframe
from upliftspark.sources.tables import stored

MAX_BROADCAST_DIGESTS = 1_000_000

# Number of hash buckets for first words. Bounds the catalogue metadata sent to each task.
OPENINGS = 1_024

# Number of leading digest bits that tasks use to prefilter candidates against the catalogue.
PREFIX_BITS = 19

# Spelling variants that the SPDX matching guidelines treat as equivalent, mapped to a standard form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "sub license": "sublicense",
}

# A rights reservation is treated as part of a license that starts within NOTICE_WORDS words of it.
RESERVATION = "all rights reserved"
NOTICE_WORDS = 50

# A copyright statement extends to the end of its sentence or line, or up to a notice. Subsequent
# sentences of one or two words, such as those after an initial, count as part of the holder's name.
COPYRIGHT_MARKS = ("©", "(c)", "copyright")
_MARK = r"©|\(c\)\s*\d{4}|copyright:?\s*(?:©|\(c\)|\d{4}|[\[<{])"
_NOTICE = rf"(?:{RESERVATION}|(?:licen[cs]ed|released|distributed) under|spdx-)"
_NAME = r"(?:(?!licen|\.\s)\S)++"
_MORE_NAME = rf"\.[ \t]++{_NAME}(?:[ \t]++{_NAME})??(?=\.\s|[ \t\r]*+(?:$|{_NOTICE}))"
COPYRIGHT = re.compile(
    rf"(?:{_MARK})(?:(?!{_NOTICE}|\.\s).)*+(?:{_MORE_NAME})*+", re.MULTILINE
)

# Detect list numbers by the punctuation ending the previous clause, so line breaks do not matter.
LIST_NUMBER = re.compile(
    r"([.:;](?<!\bv\.)\s[\W_]{,400}+)(?:\d\d?|[a-z]|[ivx]{2,4})(?=[.)]\s)"
)

ENTRY = "struct<digest: binary, opening: int, words: int>"
UNITS = "array<struct<scope: string, line: int, start: int, end: int, digest: binary>>"


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue with ``license_id`` and ``text`` columns."""
    return create_small_dataframe(
        spark, iter_license_texts(), "license_id string, text string"
    )


def scan_licenses(
    docs: DataFrame, catalogue: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per id with ``has_license``, sorted ``licenses`` and their ``matches``.

    ``catalogue`` has ``license_id`` and ``text`` columns. Each match has a 1-based starting
    ``line``, a ``license_id`` and a ``scope``: the whole text, a paragraph or more, or one line. A
    match suppresses nested matches and any rights reservation just before it. Catalogue digests are
    broadcast if there are few enough; otherwise both sides shuffle digests, never the text.

    Null and empty texts match nothing, and long texts are not truncated. Rows with the same id,
    including a null id, are grouped together. Catalogue rows with no id or no words are ignored,
    and a text listed under two ids matches both. Empty input returns no rows, and an empty
    catalogue yields no matches. Other columns are ignored regardless of their names.
    """
    entries = catalogue.withColumn(
        "entry", map_texts(_LicenseScanner().entries, "text", ENTRY)
    )
    entries = entries.filter("license_id IS NOT NULL").select("license_id", "entry.*")
    lookup = aggregate(
        entries, "digest", "opening", "words", license_ids="collect_set(license_id)"
    )
    lookup = stored(lookup, "licenses").filter("digest IS NOT NULL")
    signatures = aggregate(lookup, "opening", "words", digests="count(*)")
    signatures = collect_bounded(signatures, "The list of licence lengths")
    can_broadcast = (
        sum(signature.digests for signature in signatures) <= MAX_BROADCAST_DIGESTS
    )

    prefix = f"shiftright(INT(conv(hex(substring(digest, 1, 3)), 16, 10)), {24 - PREFIX_BITS})"
    (prefixes,) = aggregate(lookup, prefixes=f"collect_set({prefix})").first()

    scanner = _LicenseScanner([signature[:2] for signature in signatures], prefixes)
    candidates = docs.select(
        col(id_column).alias("id"),
        xxhash64(col(text).cast("string")).alias("version"),
        map_texts(scanner.units, text, UNITS).alias("units"),
    ).selectExpr("id", "version", "inline_outer(units)")
    joined = candidates.join(
        lookup.hint("broadcast" if can_broadcast else "shuffle_hash"), "digest", "left"
    )
    doc_matches = aggregate(
        joined.filter("license_ids IS NOT NULL OR scope = 'text'"),
        "id",
        "version",
        found="""array_sort(collect_set(struct(start, -end, end, line, scope, license_ids))
                            FILTER (WHERE license_ids IS NOT NULL))""",
    )
    outermost = let(
        "filter(found, (m, i) -> m.end > reach[i])", reach=prefix_maxima("found.end")
    )
    match = struct(line="m.line", scope="m.scope", license_id="name")
    matches = f"flatten(transform({outermost}, m -> transform(m.license_ids, name -> {match})))"
    return project(
        aggregate(
            doc_matches, "id", found=f"array_distinct(flatten(collect_set({matches})))"
        ),
        **{id_column: "id"},
        has_license="size(found) > 0",
        licenses="array_sort(array_distinct(found.license_id))",
        matches="array_sort(found)",
    )


class _NormalizedBatch(NamedTuple):
    """Normalized word hashes for a batch, with text ``i`` at ``offsets[i]:offsets[i + 1]``.

    ``is_edge`` marks words that start a line or sentence and ends with a True sentinel. Rights
    reservations are removed from the words and recorded as (text index, line, next word index).
    """

    hashes: np.ndarray
    lines: np.ndarray
    is_edge: np.ndarray
    offsets: np.ndarray
    reservations: list[list[int]]


class _LicenseScanner:
    """Executor-side text hashing and candidate generation.

    ``signatures`` are the (first-word bucket, word count) pairs of known licenses, and ``prefixes``
    are the leading bits of their digests. A common first word yields a candidate span for each of
    many license lengths, so tasks emit only spans with a known digest prefix; no others can match.
    """

    def __init__(
        self, signatures: Sequence[tuple[int, int]] = (), prefixes: Sequence[int] = ()
    ) -> None:
        self.hasher = WordHasher()
        self.openings, self.lengths = (
            np.array(sorted(signatures), np.int64).reshape(-1, 2).T
        )
        self.is_known_prefix = bytearray(2**PREFIX_BITS)
        for prefix in prefixes:
            self.is_known_prefix[prefix] = True

    def entries(self, texts: list[str]) -> list[tuple | None]:
        batch = self._canonical(texts)
        sequences = np.split(batch.hashes, batch.offsets[1:-1])
        for text_idx, *_ in batch.reservations:
            sequences[text_idx] = (
                sequences[text_idx]
                if len(sequences[text_idx])
                else self._hashes(RESERVATION)
            )
        return [
            (_digest(seq), seq[0] % OPENINGS, len(seq)) if len(seq) else None
            for seq in sequences
        ]

    def units(self, texts: list[str]) -> list[list[tuple]]:
        """Return match candidates per text: the full text, word spans and rights reservations."""
        hashes, lines, is_boundary, offsets, reservations = self._canonical(texts)
        bounds = list(pairwise(offsets.tolist()))
        candidates = [
            [("text", 1, 0, end - start + 1, _digest(hashes[start:end]))]
            for start, end in bounds
        ]

        starts = np.flatnonzero(is_boundary[:-1])
        buckets = (hashes[starts] % OPENINGS).view(np.int64)
        first, last = (
            self.openings.searchsorted(buckets, side) for side in ("left", "right")
        )
        start_indices, signature_indices = expand_ranges(first, last - first)
        starts, ends = (
            starts[start_indices],
            starts[start_indices] + self.lengths[signature_indices],
        )
        text_indices = offsets.searchsorted(starts, "right") - 1
        is_valid = (ends <= offsets[text_indices + 1]) & is_boundary.take(
            ends, mode="clip"
        )
        for text_idx, start, end in np.stack([text_indices, starts, ends], axis=1)[
            is_valid
        ].tolist():
            digest = _digest(hashes[start:end])
            if not self.is_known_prefix[
                int.from_bytes(digest[:3]) >> (24 - PREFIX_BITS)
            ]:
                continue
            scope = "line" if lines[start] == lines[end - 1] else "paragraph"
            location = (
                int(lines[start]),
                start - bounds[text_idx][0],
                end - bounds[text_idx][0],
            )
            candidates[text_idx].append((scope, *location, digest))

        # These offsets nest a reservation inside any match that contains or closely follows it.
        reservation_digest = _digest(self._hashes(RESERVATION))
        for text_idx, line, word_idx in reservations:
            word_idx -= bounds[text_idx][0]
            candidates[text_idx].append(
                (
                    "line",
                    line,
                    word_idx + NOTICE_WORDS,
                    word_idx + 1,
                    reservation_digest,
                )
            )
        return candidates

    def _canonical(self, texts: list[str]) -> _NormalizedBatch:
        texts = [_normalize_text(text) for text in texts]
        hashes, starts, _, offsets = self.hasher.words(texts)
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        newlines = np.flatnonzero(code_points == ord("\n"))
        sentence_ends = np.flatnonzero(np.isin(code_points, [*b".!?"]))
        sentence_ends = sentence_ends[code_points[sentence_ends + 1] <= ord(" ")]
        is_boundary = np.zeros(len(hashes) + 1, bool)
        is_boundary[starts.searchsorted(np.concatenate((newlines, sentence_ends)))] = (
            True
        )

        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        first_lines = newlines.searchsorted(
            sizes_to_offsets([len(text) + 1 for text in texts])
        )
        newlines_before = np.bincount(
            starts.searchsorted(newlines), minlength=len(hashes)
        ).cumsum()
        lines = newlines_before[: len(hashes)] - first_lines[text_indices] + 1

        keep_mask = np.ones(len(hashes), bool)
        for variant, standard in self._spellings:
            positions = _find_phrase_positions(hashes, text_indices, variant)
            hashes[positions[:, : len(standard)]] = standard
            keep_mask[positions[:, len(standard) :]] = False
        reservations = _find_phrase_positions(
            hashes, text_indices, self._hashes(RESERVATION)
        )
        reservations = reservations[
            is_boundary[reservations[:, 0]] & is_boundary[reservations[:, -1] + 1]
        ]
        keep_mask[reservations] = False

        reservation_starts = reservations[:, 0]
        new_indices = sizes_to_offsets(keep_mask)
        return _NormalizedBatch(
            hashes[keep_mask],
            lines[keep_mask],
            is_boundary[np.append(keep_mask, True)],
            new_indices[offsets],
            np.stack(
                [
                    text_indices[reservation_starts],
                    lines[reservation_starts],
                    new_indices[reservation_starts],
                ],
                axis=1,
            ).tolist(),
        )

    def _hashes(self, phrase: str) -> np.ndarray:
        return self.hasher.words([phrase]).hashes

    @cached_property
    def _spellings(self) -> list[tuple[np.ndarray, np.ndarray]]:
        pairs = (EQUIVALENT_WORDS | EQUIVALENT_PHRASES).items()
        return [
            (self._hashes(variant), self._hashes(standard))
            for variant, standard in pairs
        ]


def _normalize_text(text: str) -> str:
    """Case-fold text and strip copyright statements and list numbers, preserving line numbers."""
    text = ". " + unicodedata.normalize("NFKC", text).casefold().replace("&", " and ")
    if any(mark in text for mark in COPYRIGHT_MARKS):
        text = COPYRIGHT.sub(lambda match: ". " + "\n" * match[0].count("\n"), text)
    return LIST_NUMBER.sub(r"\1", text)


def _find_phrase_positions(
    hashes: np.ndarray, text_indices: np.ndarray, phrase: np.ndarray
) -> np.ndarray:
    """Return the word positions of ``phrase``, with one row per occurrence within a single text."""
    positions = np.flatnonzero(hashes == phrase[0])[:, None] + np.arange(len(phrase))
    positions = positions[positions[:, -1] < len(hashes)]
    in_same_text = text_indices[positions[:, 0]] == text_indices[positions[:, -1]]
    return positions[in_same_text & (hashes[positions] == phrase).all(axis=1)]


def _digest(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes)
