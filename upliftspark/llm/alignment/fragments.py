"""Chunked alignment of two tokenizations of a text.

A *cut* is a byte offset where both an A token and a B token end, and a *group* is the tokens
between two cuts. A chunk is a byte range of the text. The tokens ending in a chunk form a
*fragment*: an open prefix up to the first cut, closed groups, and an open suffix. Merging adjacent
fragments closes the group between them. Merging is associative, so a text's fragments are combined
by tree reduction. The lowest levels run within one task, which processes a *section* of a few
chunks. Sections of longer texts are distributed across tasks, and each further level is a shuffle.

Groups are stored in a flat array of 32-bit integers: the A IDs, then the bitwise complement of each
B ID, so sign changes delimit the groups. An ``alignment`` is the compressed form of this array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2
from pyspark.sql.pandas.types import from_arrow_type

from upliftspark.functions.sql import aggregate, project, struct, with_columns
from upliftspark.llm.alignment.encoding import (
    UNENCODABLE_ID,
    PairEncoder,
    TokenizerPair,
    Tokens,
    word_start_mask,
)
from upliftspark.llm.batches import limit_arrow_batch_size, map_values

# Words are deduplicated per batch, so larger batches encode faster but use more memory.
BATCH_BYTES = 5 * 1024 * 1024

# Maximum number of sections a word can span, since each section encodes its boundary words in full.
SECTIONS_PER_WORD = 8

NO_TOKENS = np.empty(0, np.int32)
SECTIONS_SCHEMA = "array<struct<passage: binary, start: int, end: int>>"
GROUPS_SCHEMA = "array<struct<a_ids: array<int>, b_ids: array<int>>>"
FRAGMENT_TYPE = pa.struct(
    {"tokens": pa.binary(), "prefix": pa.int32(), "closed": pa.int32()}
)


@dataclass(frozen=True)
class AlignmentSettings:
    """Settings for chunking and distributing texts. They do not affect the resulting groups.

    A section has ``section_chunks`` chunks of ``chunk_bytes`` bytes. Each shuffle merges up to
    ``fan_in`` fragments into one.
    """

    chunk_bytes: int = 4_096
    section_chunks: int = 8
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or self.section_chunks < 1 or self.fan_in < 2:
            raise ValueError(f"Out of range: {self}")

    @property
    def section_bytes(self) -> int:
        return self.chunk_bytes * self.section_chunks


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    settings: AlignmentSettings = AlignmentSettings(),
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and the token ``alignment`` for each row of ``docs``.

    Both tokenizers encode the text with a leading space and treat special tokens as plain text.
    The alignment is empty if the text is null, empty, or fails to round-trip through either
    tokenizer. Texts are never truncated, and only those spanning multiple sections are shuffled.
    Duplicate rows are preserved, empty input gives empty output, and an ``alignment`` column in
    ``keep`` is overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    passthrough_columns = [name for name in keep if name.lower() != "alignment"]
    rows = docs.select(
        F.struct(*keep).alias("kept"), col(text_column).cast("string").alias("text")
    )
    rows = project(
        rows, "kept", passage="BINARY(IF(text != '', concat(' ', text), ''))"
    )
    to_fragments = partial(
        _with_fragments, tokenizers=tokenizers, chunk_bytes=settings.chunk_bytes
    )
    is_long = f"length(passage) > {settings.section_bytes}"

    single_section = struct(passage="passage", start="0", end="length(passage)")
    aligned = to_fragments(
        project(rows.where(f"NOT {is_long}"), "kept", section=single_section)
    )
    (max_length,) = aggregate(rows, longest="nvl(max(length(passage)), 0)").first()
    if max_length > settings.section_bytes:
        fragments = to_fragments(
            _split_into_sections(rows.where(is_long), settings.section_bytes)
        )
        aligned = aligned.union(_tree_merge_fragments(fragments, max_length, settings))
    alignment = expr("nvl(fragment.tokens, X'') AS alignment")
    return aligned.select(
        *(col("kept")[name].alias(name) for name in passthrough_columns), alignment
    )


def alignment_groups(alignment: str = "alignment") -> Column:
    """Decode an alignment into an array of groups, each with ``a_ids`` and ``b_ids``."""

    def decode_groups(packed: bytes | None) -> list[tuple]:
        tokens = unpack_tokens(packed)
        sides = [tokens[start:end] for start, end in pairwise(side_offsets(tokens))]
        return [
            (a.tolist(), (~b).tolist())
            for a, b in zip(sides[::2], sides[1::2], strict=True)
        ]

    return map_values(decode_groups, alignment, GROUPS_SCHEMA)


def pack(tokens: np.ndarray) -> bytes:
    """Compress token IDs, byte-shuffling them first because the high bytes are mostly identical."""
    byte_planes = tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1) if len(tokens) else b""


def unpack_tokens(packed: bytes | None) -> np.ndarray:
    if not packed:
        return NO_TOKENS
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def side_offsets(tokens: np.ndarray) -> np.ndarray:
    """Return the alternating A and B start offsets of each group, then the final end offset."""
    is_b = np.concatenate(([True], tokens < 0, [False]))
    return np.flatnonzero(is_b[1:] != is_b[:-1])


class Fragment(NamedTuple):
    """The tokens ending in a byte range. If the range has no cut, all of them are in ``prefix``."""

    prefix: np.ndarray = NO_TOKENS
    closed: np.ndarray | None = None
    suffix: np.ndarray = NO_TOKENS

    @classmethod
    def of_range(cls, a: Tokens, b: Tokens, start: int, end: int) -> Fragment:
        """Build a fragment from the tokens whose end offsets are in ``(start, end]``."""
        a_slice, b_slice = (
            slice(*side.ends.searchsorted([start, end], "right")) for side in (a, b)
        )
        a_ends = a.ends[a_slice] - start
        b_ends = b.ends[b_slice] - start
        end_counts = np.zeros(end - start + 1, np.int8)
        end_counts[a_ends] = 1
        end_counts[b_ends] += 1
        cumulative_cuts = (end_counts == 2).cumsum(dtype=np.int32)

        group_ids = cumulative_cuts[np.concatenate((a_ends, b_ends)) - 1]
        tokens = np.concatenate((a.ids[a_slice], ~b.ids[b_slice]))[
            group_ids.argsort(kind="stable")
        ]
        if not cumulative_cuts[-1]:
            return cls(tokens)
        prefix_end = np.count_nonzero(group_ids == 0)
        suffix_start = np.count_nonzero(group_ids < cumulative_cuts[-1])
        return cls(
            tokens[:prefix_end], tokens[prefix_end:suffix_start], tokens[suffix_start:]
        )

    def then(self, other: Fragment) -> Fragment:
        """Merge this fragment with the next one. ``Fragment()`` is the identity element."""
        boundary_group = np.concatenate(
            (self.prefix if self.closed is None else self.suffix, other.prefix)
        )
        boundary_group = np.concatenate(
            (boundary_group[boundary_group >= 0], boundary_group[boundary_group < 0])
        )
        if self.closed is None:
            return other._replace(prefix=boundary_group)
        if other.closed is None:
            return self._replace(suffix=boundary_group)
        closed = np.concatenate((self.closed, boundary_group, other.closed))
        return Fragment(self.prefix, closed, other.suffix)

    def to_row(self) -> tuple[bytes, int, int | None]:
        tokens = np.concatenate([part for part in self if part is not None])
        return (
            pack(tokens),
            len(self.prefix),
            None if self.closed is None else len(self.closed),
        )

    @classmethod
    def from_row(cls, tokens: bytes, prefix: int, closed: int | None) -> Fragment:
        split_indices = [] if closed is None else [prefix, prefix + closed]
        return cls(*np.split(unpack_tokens(tokens), split_indices))


def merge_fragments(fragments: Sequence[Fragment]) -> Fragment:
    """Merge consecutive fragments, using divide and conquer to limit token copying."""
    if len(fragments) < 2:
        return fragments[0] if fragments else Fragment()
    mid = len(fragments) // 2
    return merge_fragments(fragments[:mid]).then(merge_fragments(fragments[mid:]))


def cut_into_sections(passage: bytes, size: int) -> list[tuple[bytes, int, int]]:
    """Split a passage into ranges of ``size`` bytes.

    Each section holds the whole words overlapping its range, and the range's start and end offsets
    within them. Ranges that meet inside a very long word are merged.
    """
    word_starts = np.concatenate(
        ([0], np.flatnonzero(word_start_mask(passage)), [len(passage)])
    )
    boundaries = np.append(np.arange(0, len(passage), size), len(passage))
    prev_starts = word_starts[word_starts.searchsorted(boundaries, "right") - 1]
    next_starts = word_starts[word_starts.searchsorted(boundaries)]
    splits = np.stack([prev_starts, boundaries, next_starts], axis=1)[
        next_starts - prev_starts < SECTIONS_PER_WORD * size
    ]
    return [
        (passage[slice_start:slice_end], start - slice_start, end - slice_start)
        for (slice_start, start, _), (_, end, slice_end) in pairwise(splits.tolist())
    ]


def _split_into_sections(rows: DataFrame, size: int) -> DataFrame:
    """Explode rows into sections and shuffle them, collapsing duplicates into a ``copies`` count."""
    section_array = map_values(
        partial(cut_into_sections, size=size), "passage", SECTIONS_SCHEMA
    )
    digest = sha2("passage", 256).alias("digest")
    sections = rows.select("kept", digest, section_array.alias("sections")).selectExpr(
        "kept", "digest", "posexplode_outer(sections) AS (place, section)"
    )
    return aggregate(sections, "kept", "digest", "place", "section", copies="count(*)")


def _with_fragments(
    sections: DataFrame, tokenizers: TokenizerPair, chunk_bytes: int
) -> DataFrame:
    """Replace each ``section`` with its ``fragment``, or null if any word cannot be encoded."""
    passthrough_columns = sections.drop("section").columns

    def align_section(a: Tokens, b: Tokens, start: int, end: int) -> tuple | None:
        if UNENCODABLE_ID in a.ids or UNENCODABLE_ID in b.ids:
            return None
        chunks = pairwise([*range(start, end, chunk_bytes), end])
        return merge_fragments(
            [Fragment.of_range(a, b, *chunk) for chunk in chunks]
        ).to_row()

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in _coalesce_batches(batches):
            encoder = encoder or PairEncoder(tokenizers)
            passages, *ranges = (
                field.to_pylist() for field in batch["section"].flatten()
            )
            encoded = zip(encoder.encode(passages), *ranges, strict=True)
            fragments = [
                align_section(a, b, start, end) for (a, b), start, end in encoded
            ]
            yield batch.select(passthrough_columns).append_column(
                "fragment", pa.array(fragments, FRAGMENT_TYPE)
            )

    schema = sections.select(passthrough_columns).schema.add(
        "fragment", from_arrow_type(FRAGMENT_TYPE)
    )
    return sections.mapInArrow(align_batches, schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last hold at least ``BATCH_BYTES``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= BATCH_BYTES:
            batch, buffer = pa.concat_batches(buffer), []
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


def _tree_merge_fragments(
    fragments: DataFrame, max_length: int, settings: AlignmentSettings
) -> DataFrame:
    """Tree-reduce to one fragment per text, using enough levels to cover ``max_length`` bytes."""
    covered_bytes = settings.section_bytes
    while covered_bytes < max_length:
        siblings = aggregate(
            with_columns(fragments, parent=f"place DIV {settings.fan_in}"),
            "kept",
            "digest",
            "parent",
            copies="max(copies)",
            fragments="array_sort(collect_list(struct(place, fragment))).fragment",
        )
        merged = map_values(
            _merge_fragment_rows,
            "fragments",
            from_arrow_type(FRAGMENT_TYPE).simpleString(),
        )
        fragments = siblings.withColumns({"place": col("parent"), "fragment": merged})
        covered_bytes *= settings.fan_in
    return with_columns(fragments, copy="explode(sequence(1, copies))").select(
        "kept", "fragment"
    )


def _merge_fragment_rows(rows: list[dict | None]) -> tuple | None:
    if None in rows:
        return None
    if len(rows) == 1:
        return tuple(rows[0].values())
    return merge_fragments([Fragment.from_row(**row) for row in rows]).to_row()
