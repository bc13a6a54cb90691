"""Deduplicate passages across a corpus using a sliding window of sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from upliftspark.functions.sql import aggregate
from upliftspark.llm.batches import expand_ranges, sizes_to_offsets, iter_text_batches
from upliftspark.llm.expressions import replace_spans
from upliftspark.llm.frames import salted_join, unpack_rows
from upliftspark.llm.words import WordHasher, Words
from upliftspark.sources.tables import stored

# Matches terminal punctuation followed by optional closing quotes or brackets and whitespace,
# full-width terminal punctuation, or a newline.
SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*+\s+|[。！？\n]\s*""")

SPAN_COLUMNS = "id long, version int, start int, end int, high long, low int"

MIN_ANCHOR_WORDS = 4
POSITION_BITS = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SpanSettings:
    """Span size settings for passage deduplication.

    A span starts at every sentence and covers ``sentences`` sentences. It is extended to at least
    ``min_words`` words, because a few very short sentences can repeat by chance. Fewer sentences
    also form a span once they reach ``enough_words`` words, so passages with a few long sentences
    are detected. An extra span extends backwards from the last sentence to cover the end of a text.

    An exact duplicate of ``passage_words`` words is always detected. If sentences are so long that
    such a passage contains no complete span, an n-gram of ``enough_words`` words is used as a
    fallback. Set ``passage_words`` to None to disable the fallback and remove only whole sentences.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 40
    passage_words: int | None = 51

    def __post_init__(self) -> None:
        upper_bound = (
            self.enough_words if self.passage_words is None else self.passage_words
        )
        if (
            self.sentences < 1
            or not 1 <= self.min_words <= self.enough_words <= upper_bound
        ):
            raise ValueError(f"Out of range: {self}")


def remove_repeated_spans(
    docs: DataFrame,
    settings: SpanSettings = SpanSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove spans from ``text_column`` that already occurred in the same or another document.

    Adds ``n_repeated_spans`` and ``removed_chars``. Spans are compared by their words, ignoring
    case and punctuation. The first occurrence, ordered by id and then position, is kept.

    Spans are shuffled as 96-bit hashes and counted with map-side aggregation. The join back is
    salted for frequent spans. Texts are shuffled only once, to join with the ranges to remove.

    Null or empty texts, texts too short for a span and rows with a null id are left unchanged. Rows
    with the same id and text count as one document and get the same result. Very long texts are
    not truncated, empty input yields empty output, and existing output columns are overwritten.
    """
    keyed = docs.select(
        col(id_column).cast("long").alias("id"),
        F.hash(col(text_column).cast("string")).alias("version"),
        struct("*").alias("row"),
    )
    text_expr = col("row")[text_column].cast("string").alias("text")
    texts = keyed.filter("id IS NOT NULL").select("id", "version", text_expr)
    spans = stored(texts.mapInArrow(_SpanHasher(settings).spans, SPAN_COLUMNS), "spans")

    removals = aggregate(
        _find_duplicate_spans(spans),
        "id",
        "version",
        cuts="collect_set(struct(start, end))",
    )
    joined = keyed.filter("id IS NOT NULL").join(removals, ["id", "version"], "left")
    joined = joined.unionByName(keyed.filter("id IS NULL"), allowMissingColumns=True)
    cleaned = joined.select("row", "cuts", text_expr).withColumn(
        "cleaned", expr(replace_spans("text", "array_sort(cuts)", "''"))
    )
    return unpack_rows(
        cleaned,
        **{text_column: "cleaned"},
        n_repeated_spans="BIGINT(nvl(array_size(cuts), 0))",
        removed_chars="BIGINT(IF(cuts IS NULL, 0, length(text) - length(cleaned)))",
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return every occurrence of each span except the first."""
    spans = spans.selectExpr(
        "struct(high, low) AS span", "id", "version", "start", "end"
    )
    span_counts = aggregate(spans, "span", group_size="count(*)", first_id="min(id)")
    repeated = salted_join(spans, span_counts.filter("group_size > 1"), "span")
    repeated = stored(repeated.drop("group_size"), "occurrences")

    first_doc_spans = repeated.filter("id = first_id")
    first_occurrences = aggregate(
        first_doc_spans,
        "span",
        group_size="count(*)",
        first="min(struct(start, version))",
    )
    first_doc_duplicates = salted_join(
        first_doc_spans, first_occurrences.filter("group_size > 1"), "span"
    )
    first_doc_duplicates = first_doc_duplicates.filter(
        "struct(start, version) <> first"
    ).select(*repeated.columns)
    return repeated.filter("id <> first_id").union(first_doc_duplicates)


class _SpanHasher:
    def __init__(self, settings: SpanSettings) -> None:
        self.settings = settings
        self.hasher = WordHasher()

    def spans(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                text_indices, columns = self._spans_of(texts)
                keys = {
                    name: batch[name][rows].take(text_indices)
                    for name in ("id", "version")
                }
                yield pa.record_batch(keys | columns)

    def _spans_of(self, texts: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        words = self.hasher.words(texts)
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        spans = self._sentence_spans(texts, words, text_starts)
        spans = np.hstack([spans, self._stand_ins(spans, words, text_starts[-1])])
        first_word, end_word, starts, ends = spans
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        ends = np.minimum(ends, text_starts[text_indices + 1] - 1)

        hashes = memoryview(words.hashes)
        ranges = zip(first_word.tolist(), end_word.tolist(), strict=True)
        digests = b"".join(
            [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in ranges]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        return text_indices, {
            "start": (starts - text_starts[text_indices]).astype(np.int32),
            "end": (ends - text_starts[text_indices]).astype(np.int32),
            "high": high,
            "low": low.astype(np.int32),
        }

    def _sentence_spans(
        self, texts: list[str], words: Words, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return span bounds as four rows: start word, end word, start offset and end offset.

        Offsets refer to the concatenated texts. Spans are distinct and sorted by start, then end.
        """
        sentence_ends = [
            match.end() for match in SENTENCE_END.finditer("\n".join(texts))
        ]
        boundaries = np.sort(
            np.concatenate([np.array(sentence_ends, np.int64), text_starts])
        )
        word_offsets = np.searchsorted(words.starts, boundaries)

        sentences = np.flatnonzero(np.diff(word_offsets))
        first_word = word_offsets[sentences]
        end_word = word_offsets[sentences + 1]
        text_indices = np.searchsorted(text_starts, boundaries[sentences], "right") - 1
        first, last = self._sentence_ranges(first_word, end_word, text_indices)
        starts = boundaries[sentences[first]]
        ends = boundaries[sentences[last] + 1]
        return np.stack([first_word[first], end_word[last], starts, ends])

    def _sentence_ranges(
        self, first_word: np.ndarray, end_word: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's first and last sentence from sentence word bounds and text indices."""
        settings = self.settings
        n_sentences = len(text_indices)
        indices = np.arange(n_sentences)
        full_ends = np.maximum(
            indices + settings.sentences - 1,
            np.searchsorted(end_word, first_word + settings.min_words),
        )
        early_ends = np.searchsorted(end_word, first_word + settings.enough_words)
        tail_ends = np.flatnonzero(np.diff(text_indices, append=-1))
        tail_starts = np.clip(
            tail_ends - settings.sentences + 1,
            np.searchsorted(
                first_word, end_word[tail_ends] - settings.enough_words, "right"
            )
            - 1,
            np.searchsorted(
                first_word, end_word[tail_ends] - settings.min_words, "right"
            )
            - 1,
        )
        first = np.concatenate([indices, indices[early_ends < full_ends], tail_starts])
        last = np.concatenate(
            [full_ends, early_ends[early_ends < full_ends], tail_ends]
        )
        is_valid = (first >= 0) & (last < n_sentences)
        is_valid[is_valid] = (
            text_indices[first[is_valid]] == text_indices[last[is_valid]]
        )
        packed_ranges = np.sort((first * n_sentences + last)[is_valid])
        return np.divmod(
            packed_ranges[np.diff(packed_ranges, prepend=-1) > 0], n_sentences
        )

    def _stand_ins(self, spans: np.ndarray, words: Words, n_chars: int) -> np.ndarray:
        """Return a fallback n-gram for each passage that contains none of ``spans``.

        Uses the same four-row layout as ``_sentence_spans``. Skips n-grams already in ``spans``.
        """
        size = self.settings.enough_words
        passage_words = self.settings.passage_words
        if passage_words is None or len(words.hashes) < passage_words:
            return spans[:, :0]
        passage_counts = np.maximum(np.diff(words.offsets) - passage_words + 1, 0)
        _, passage_starts = expand_ranges(words.offsets[:-1], passage_counts)
        next_span = np.searchsorted(spans[0], passage_starts, "right")
        uncovered_starts = passage_starts[
            np.append(spans[1], len(words.hashes))[next_span]
            >= passage_starts + passage_words
        ]

        is_selected = np.zeros(len(words.hashes), bool)
        is_selected[
            _select_anchors(words.hashes, uncovered_starts, passage_words, size)
        ] = True
        is_selected[spans[0, spans[1] - spans[0] == size]] = False
        first = np.flatnonzero(is_selected)
        starts = np.append(words.starts, n_chars)
        return np.stack([first, first + size, starts[first], starts[first + size]])


def _select_anchors(
    hashes: np.ndarray, starts: np.ndarray, passage_words: int, size: int
) -> np.ndarray:
    """Return the start of one ``size``-word n-gram for the passage at each of ``starts``.

    Selection depends only on the passage's content, so duplicates select the same n-gram. Its
    offset is the position of the *anchor* (the short word sequence with the smallest checksum)
    modulo the number of candidate n-grams. Overlapping passages therefore usually select the same
    n-gram (mod-minimizer; Groot Koerkamp and Pibiri, WABI 2024).
    """
    n_candidates = passage_words - size + 1
    anchor_size = min(MIN_ANCHOR_WORDS + (size - MIN_ANCHOR_WORDS) % n_candidates, size)
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))
    checksums = (
        prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
    ) & ~POSITION_BITS
    minimizers = checksums | np.arange(len(checksums), dtype=np.uint64)

    window_size = 1
    n_anchors = passage_words - anchor_size + 1
    while step := min(window_size, n_anchors - window_size):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size += step
    return (
        starts
        + ((minimizers[starts] & POSITION_BITS).astype(np.int64) - starts)
        % n_candidates
    )
