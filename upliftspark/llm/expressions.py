"""SQL expression builders for arrays and code points, with near-linear cost in the row size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from upliftspark.functions.sql import Constant, array, literal

SCAN_BLOCK = 128


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in let bindings that are evaluated once. A binding may reference earlier ones.

    Spark would otherwise re-evaluate an expression inside a lambda for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def literal_frame(
    spark: SparkSession, records: Iterable[Sequence[Constant]], schema: str
) -> DataFrame:
    """Create a small DataFrame from SQL literals."""
    rows_sql = array(f"struct({', '.join(map(literal, record))})" for record in records)
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(CAST({rows_sql} AS array<struct<{schema}>>))"
    )


def prefix_sums(values: str) -> str:
    """Build SQL for the cumulative sums of an integer array, with a leading 0."""
    return _scan(values, "{} + {}")


def prefix_maxima(values: str) -> str:
    """Build SQL for a running maximum: element ``i`` is the max of 0 and the first ``i`` values."""
    return _scan(values, "greatest({}, {})")


def _scan(values: str, combine_template: str) -> str:
    """Build a prefix scan in small blocks and flatten once, since each append copies the array."""
    step = combine_template.format("element_at(scan_run, -1)", "scan_value")
    block = f"""aggregate(
        slice(scan_values, scan_block * {SCAN_BLOCK} + 1, {SCAN_BLOCK}),
        array(element_at(element_at(scan_done, -1), -1)),
        (scan_run, scan_value) -> concat(scan_run, array({step})))"""
    blocks = f"""aggregate(
        sequence(0, INT(size(scan_values) DIV {SCAN_BLOCK})),
        array(array(0)),
        (scan_done, scan_block) -> concat(scan_done, array(slice({block}, 2, {SCAN_BLOCK}))))"""
    return let(f"flatten({blocks})", scan_values=values)


def to_utf32(text: str) -> str:
    """Encode ``text`` as UTF-32 for random access. ``substring`` scans strings from the start."""
    return f"encode({text}, 'UTF-32')"


def between(utf32: str, start: str, end: str) -> str:
    """Decode the zero-based code point range ``[start, end)`` of a ``to_utf32`` result.

    The decoder strips one leading byte order mark, so one is prepended to preserve any in the text.
    """
    byte_slice = f"substring({utf32}, 4 * ({start}) + 1, 4 * (({end}) - ({start})))"
    return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each of ``spans`` in ``text`` with ``replacement``, which may reference ``span``.

    Spans have ``start`` and ``end`` code point offsets and must be sorted by start. Overlapping
    spans are merged and use the first span's replacement.
    """
    prefix = between("edit_points", "edit_reach[i]", "span.start")
    segment = f"IF(span.start < edit_reach[i], '', concat({prefix}, {replacement}))"
    suffix = between(
        "edit_points", "element_at(edit_reach, -1)", "INT(length(edit_points) DIV 4)"
    )
    edited = let(
        f"concat(array_join(transform(edit_spans, (span, i) -> {segment}), ''), {suffix})",
        edit_points=to_utf32(text),
        edit_reach=prefix_maxima("edit_spans.end"),
    )
    return let(f"IF(size(edit_spans) > 0, {edited}, {text})", edit_spans=spans)
