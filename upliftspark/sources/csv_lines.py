"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's CSV source reads such a file in a single task, and one unclosed quote consumes the rest of
the file. This module instead uses window functions over per-line flags to find the lines of each
record: a quoted field is open at the end of one line, and the next unpaired quote closes it. Only
those lines are grouped. The windows run over one row per chunk of lines, and then within each chunk
over the lines that may start or end inside an open field.

Most lines are still complete records, and their text is not shuffled. A line is flagged
``looks_whole`` if it has an even number of quotes and a date field. Few of these belong to a longer
record, so a broadcast join identifies them. Only the other lines need a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from upliftspark.functions import csv_text
from upliftspark.functions.sql import aggregate, project, with_columns
from upliftspark.runtime import union_all
from upliftspark.sources.tables import stored

LINES_PER_CHUNK = 4_096

# Skip the broadcast hint if ``looks_whole`` has more false positives than this.
MAX_BROADCAST_LINES = 1_000_000

_CHUNK = ["file_id", "block", "chunk"]
_OUTLINE = ["first_position", "last_position", "marks"]
_LINE = ["file_id", "position", "looks_whole"]


@dataclass(frozen=True)
class Regrouping:
    """A plan for grouping CSV lines into records.

    ``parts`` maps each line of a header or multiline record to that record's ``first_line``.
    """

    lines: DataFrame
    parts: DataFrame

    @classmethod
    def plan(cls, lines: DataFrame) -> Regrouping:
        """Build a plan from the columns ``file_id``, ``block``, ``position`` and ``line``.

        No text is shuffled yet. ``if_closed`` and ``if_open`` indicate whether a line ends inside a
        quoted field, given that it starts outside or inside one, respectively. ``closes`` is null
        for a line without an unpaired quote.
        """
        opens = csv_text.opens_field("line")
        reopens = csv_text.reopens_field("line")
        flagged = with_columns(
            lines,
            chunk=f"position DIV {LINES_PER_CHUNK}",
            bytes="octet_length(line)",
            closes=f"""CASE WHEN {csv_text.has_unpaired_quote("line")}
                            THEN {csv_text.closes_field("line")} END""",
            if_closed=f"closes IS NOT NULL AND {opens}",
            if_open=f"closes IS NULL OR IF(closes, {reopens}, if_closed)",
            looks_whole=csv_text.looks_whole("line"),
        )
        flagged = stored(flagged, "lines")
        parts = stored(_summarize_blocks(flagged.drop("line")), "parts")
        return cls(flagged.select(*_LINE, "line"), parts)

    def longest_records(self) -> DataFrame:
        """Return the byte size of the ``longest`` record ``records`` would reassemble, per file."""
        record_sizes = aggregate(
            self.parts, "file_id", "first_line", bytes="sum(bytes + 1) - 1"
        )
        return aggregate(record_sizes, "file_id", longest="max(bytes)")

    def records(self) -> tuple[DataFrame, DataFrame]:
        """Return the header ``record`` of each ``file_id``, and all non-blank data records."""
        assembled = aggregate(
            self._join_parts("inner"),
            "file_id",
            "first_line",
            is_header="any(starts_file)",
            line="array_join(sort_array(collect_list(struct(block, position, line))).line, '\n')",
        )
        assembled, single_line = stored(assembled, "records"), self._join_parts("anti")
        headers, multiline, single_line = (
            project(df, "file_id", record=csv_text.strip_line_ending("line"))
            for df in (
                assembled.filter("is_header"),
                assembled.filter("NOT is_header"),
                single_line,
            )
        )
        return headers, multiline.union(single_line).filter("record != ''")

    def _join_parts(self, how: str) -> DataFrame:
        """Join ``lines`` to ``parts``, avoiding a shuffle of ``looks_whole`` lines if possible."""
        false_positives = self.parts.filter("looks_whole")
        if self._lookalike_count <= MAX_BROADCAST_LINES:
            false_positives = broadcast(false_positives)
        subsets = {
            "looks_whole": false_positives,
            "NOT looks_whole": self.parts.filter("NOT looks_whole"),
        }
        return union_all(
            self.lines.filter(cond).join(subsets[cond], _LINE, how) for cond in subsets
        )

    @cached_property
    def _lookalike_count(self) -> int:
        return self.parts.filter("looks_whole").count()


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    ambiguous = stored(
        _find_ambiguous_positions(_find_multiline_chunks(lines)), "positions"
    )
    lines = lines.join(ambiguous, [*_CHUNK, "position"])
    lines, asc_window = _with_quote_state(lines, _CHUNK, ["position"])
    local_start = f"last(IF(starts_open AND will_close, NULL, position)) IGNORE NULLS {asc_window}"
    lines = with_columns(
        lines,
        first_line=f"nvl({local_start}, open_since)",
        starts_file=f"is_first_chunk AND row_number() {asc_window} = 1",
    )
    parts = lines.filter(
        "starts_file OR first_line != position OR ends_open AND closes_later"
    )
    return parts.select(*_LINE, "block", "first_line", "starts_file", "bytes")


def _find_ambiguous_positions(chunks: DataFrame) -> DataFrame:
    """Return each line ``position`` that starts a chunk or may start or end in an open field.

    Every other line is a complete record and does not affect adjacent lines.
    """
    mark_position = "nvl(get(marks, {}).position, last_position)".format
    leading_range = (
        f"sequence(first_position, IF(open_before, {mark_position(0)}, first_position))"
    )
    open_ranges = f"""array_compact(transform(marks, (m, i) ->
        IF(m.if_closed OR m.if_open, sequence(m.position, {mark_position("i + 1")}), NULL)))"""
    return project(
        chunks,
        *_CHUNK,
        "is_first_chunk",
        "open_since",
        "open_before",
        "closed_after",
        position=f"explode_outer(array_union({leading_range}, flatten({open_ranges})))",
    )


def _find_multiline_chunks(lines: DataFrame) -> DataFrame:
    """Return chunks that may hold headers or multiline records, with surrounding quote state."""
    mark_sql = "struct(position, closes, if_closed, if_open)"
    quote_lines = lines.filter("closes IS NOT NULL")
    marks = aggregate(
        quote_lines, *_CHUNK, marks=f"sort_array(collect_list({mark_sql}))"
    )
    spans = aggregate(
        lines, *_CHUNK, first_position="min(position)", last_position="max(position)"
    )

    def open_record_start_sql(starts_open: str) -> str:
        """Build SQL for the first line of the record open at chunk end; -1 if it began earlier."""
        return f"""aggregate(marks, IF({starts_open}, -1L, NULL), (since, m) ->
            IF(since IS NOT NULL AND m.closes,
               IF(m.if_open, since, NULL), IF(m.if_closed, m.position, NULL)))"""

    chunks = with_columns(
        with_columns(spans.join(marks, _CHUNK, "left"), marks="nvl(marks, array())"),
        closes="get(marks, 0).closes",
        has_opening="exists(marks, m -> m.if_closed)",
        since_if_closed=open_record_start_sql("FALSE"),
        since_if_open=open_record_start_sql("TRUE"),
        if_closed="since_if_closed IS NOT NULL",
        if_open="since_if_open IS NOT NULL",
        open_before="FALSE",
        closed_after="FALSE",
    )
    chunk_metadata = chunks.select(*_CHUNK, *_OUTLINE)
    chunks, asc_window = _with_quote_state(
        chunks.drop(*_OUTLINE), _CHUNK[:1], _CHUNK[1:]
    )
    record_start = "nullif(IF(starts_open, since_if_open, since_if_closed), -1)"
    chunks = with_columns(
        chunks, since=f"last({record_start}) IGNORE NULLS {asc_window}"
    )
    chunks = with_columns(
        chunks,
        open_since=f"lag(since) {asc_window}",
        is_first_chunk=f"row_number() {asc_window} = 1",
    )
    return project(
        chunks.filter("is_first_chunk OR has_opening OR starts_open AND will_close"),
        *_CHUNK,
        "is_first_chunk",
        "open_since",
        open_before="starts_open",
        closed_after="closes_later",
    ).join(chunk_metadata, _CHUNK)


def _with_quote_state(
    rows: DataFrame, keys: list[str], order: list[str]
) -> tuple[DataFrame, str]:
    """Flag whether each line or chunk starts or ends in an open field, and whether that closes.

    Each row either sets the quote state regardless of its prior value, preserves it, or toggles it.
    ``open_before`` and ``closed_after`` supply the state outside the window partition. Returns the
    DataFrame and the ascending ``OVER`` clause.
    """
    asc_window, desc_window = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(key + direction for key in order)})"
        for direction in ("", " DESC")
    )
    fixed_state = "IF(if_closed = if_open, if_closed != is_flipped, NULL)"
    state_exprs = {
        "will_close": f"nvl(last(closes) IGNORE NULLS {desc_window}, closed_after)",
        "closes_later": f"nvl(lag(will_close) {desc_window}, closed_after)",
        "is_flipped": f"count_if(if_closed AND NOT if_open) {asc_window} % 2 = 1",
        "ends_open": f"nvl(last({fixed_state}) IGNORE NULLS {asc_window}, open_before) != is_flipped",
        "starts_open": f"nvl(lag(ends_open) {asc_window}, open_before)",
    }
    for name, sql in state_exprs.items():
        rows = with_columns(rows, **{name: sql})
    return rows, asc_window
