"""Parse CSV deliveries into typed records.

A *delivery* is a row holding an entire CSV file: ``file_id``, ``file_name`` (the input it belongs
to) and ``csv_text``. Each file is parsed using its own header, so column order and extra columns
may differ between files. Parsing is row-wise SQL, which works on streams and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_CSV, CsvRules
from upliftspark.functions import csv_text
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    is_in,
    project,
    struct,
    with_columns,
)
from upliftspark.sources.schemas import ALL_INPUTS, CSV_HEADER_NAMES, InputSpec

QUARANTINE_COLUMNS = (
    "file_id",
    "file_name",
    "header",
    "record",
    "problem",
    "bad_values",
)


def _get_record_column_name(source: InputSpec, column: str) -> str:
    return "ts" if column == source.time_column else column


# Unified schema of all inputs, with each input's time column renamed to ``ts``.
RECORD_COLUMNS = {
    _get_record_column_name(source, column): dtype
    for source in ALL_INPUTS
    for column, dtype in source.columns.items()
}
_LABELS = ("churn", "outreach")
_CHECKED_COLUMNS = ("member_id", "ts", *_LABELS)


def _header_name_sql(record_column: str) -> str:
    """Build SQL for a record column's CSV header name; null if the input has no such column."""
    cases = (
        f"WHEN {literal(source.file_name)} THEN {literal(CSV_HEADER_NAMES.get(column, column))}"
        for source in ALL_INPUTS
        for column in source.columns
        if _get_record_column_name(source, column) == record_column
    )
    return f"CASE file_name {' '.join(cases)} END"


def with_header_layout(files: DataFrame) -> DataFrame:
    """Add the field count, missing required columns and column indexes derived from ``header``."""
    required_columns = f"array_compact({array(map(_header_name_sql, RECORD_COLUMNS))})"
    return with_columns(
        with_columns(files, names=csv_text.fields_of("header")),
        width="size(names)",
        missing_columns=f"array_except({required_columns}, names)",
        **{
            f"{c}_at": f"INT(array_position(names, {_header_name_sql(c)})) - 1"
            for c in RECORD_COLUMNS
        },
    ).drop("names")


def split_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each non-blank ``record``, including headers, with its ``fields`` and layout."""
    files = project(
        deliveries, "file_id", "file_name", records=csv_text.split_records("csv_text")
    )
    records = with_header_layout(with_columns(files, header="records[0]")).selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (line, record)"
    )
    return project(
        records.filter("record != ''"),
        "* EXCEPT (line)",
        fields=csv_text.fields_of("record"),
        is_header="line = 0",
    )


def parse_records(records: DataFrame, rules: CsvRules = DEFAULT_CSV) -> DataFrame:
    """Parse split records into ``RECORD_COLUMNS`` and attach validation errors.

    ``status`` is ``header``, ``good`` or ``bad``. A record is bad if an ID or timestamp is present
    but unparseable, if a label is not exactly 0 or 1, or if it does not match its header. Only bad
    records keep their fields, plus their raw text if the field count is wrong. Nothing is trimmed.
    """
    raw_df = with_columns(
        records, **{f"{c}_text": f"get(fields, {c}_at)" for c in RECORD_COLUMNS}
    )
    typed_df = with_columns(
        raw_df, **{c: _parse_value_sql(c, rules) for c in RECORD_COLUMNS}
    )

    invalid_conditions = {
        column: _is_invalid_sql(column, rules) for column in _CHECKED_COLUMNS
    }
    problem_sql = f"""
        CASE WHEN size(missing_columns) > 0
                 THEN 'missing columns: ' || array_join(missing_columns, ', ')
             WHEN is_header THEN NULL
             WHEN size(fields) != width THEN 'wrong number of fields'
             WHEN {" OR ".join(invalid_conditions.values())} THEN 'unreadable value' END"""
    field_errors = array(
        f"IF({is_invalid}, {struct(column_name=_header_name_sql(c), raw_value=f'{c}_text')}, NULL)"
        for c, is_invalid in invalid_conditions.items()
    )
    return project(
        typed_df,
        "file_id",
        "file_name",
        *RECORD_COLUMNS,
        problem=problem_sql,
        status="CASE WHEN is_header THEN 'header' WHEN problem IS NULL THEN 'good' ELSE 'bad' END",
        header="IF(status = 'bad', header, NULL)",
        fields="IF(status = 'bad', fields, NULL)",
        record="IF(size(fields) != width, record, NULL)",
        bad_values=f"IF(status = 'bad', array_compact({field_errors}), NULL)",
    )


def _is_missing_sql(column: str, rules: CsvRules) -> str:
    return f"array_contains({array(map(literal, rules.null_tokens))}, {column}_text)"


def _parse_value_sql(column: str, rules: CsvRules) -> str:
    parsed = csv_text.parse_value(
        RECORD_COLUMNS[column], f"{column}_text", rules.wide_spellings
    )
    return f"IF({_is_missing_sql(column, rules)}, NULL, {parsed})"


def _is_invalid_sql(column: str, rules: CsvRules) -> str:
    """Build a SQL predicate for a field that failed to parse. Labels also reject null tokens."""
    if column in _LABELS:
        return f"{column} IS NULL AND {column}_text IS NOT NULL"
    return f"{column} IS NULL AND NOT {_is_missing_sql(column, rules)}"


def parse_deliveries(
    deliveries: DataFrame,
    sources: Sequence[InputSpec] = ALL_INPUTS,
    rules: CsvRules = DEFAULT_CSV,
) -> DataFrame:
    """Parse the deliveries that belong to one of ``sources`` into records."""
    selected = deliveries.filter(
        is_in("file_name", (source.file_name for source in sources))
    )
    return parse_records(split_deliveries(selected), rules)


def get_valid_records(parsed: DataFrame, source: InputSpec) -> DataFrame:
    """Return one input's valid records with its declared columns and ``file_id``."""
    valid = parsed.filter(
        f"status = 'good' AND file_name = {literal(source.file_name)}"
    )
    return project(
        valid,
        "file_id",
        **{name: _get_record_column_name(source, name) for name in source.columns},
    )


def as_records(table: DataFrame, source: InputSpec) -> DataFrame:
    """Map ``get_valid_records`` output back to ``RECORD_COLUMNS`` so inputs can be unioned."""
    column_map = {
        _get_record_column_name(source, name): name for name in source.columns
    }
    columns = {
        c: column_map.get(c, f"CAST(NULL AS {dtype})")
        for c, dtype in RECORD_COLUMNS.items()
    }
    return project(table, "file_id", file_name=literal(source.file_name), **columns)


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records, each with its header and rejection reason.

    Records with the right field count are formatted as well-formed CSV, ready to be corrected and
    resubmitted. All others keep their raw text.
    """
    record = f"nvl(record, {csv_text.format_record('fields')})"
    return project(
        with_columns(parsed.filter("status = 'bad'"), record=record),
        *QUARANTINE_COLUMNS,
    )


def count_rejected_values(parsed: DataFrame) -> DataFrame:
    """Count the records containing each unparseable value, per file and column."""
    # A plain explode would make Spark infer a filter that repeats the whole parse.
    values = parsed.selectExpr("file_id", "file_name", "inline_outer(bad_values)")
    return aggregate(
        values.filter("column_name IS NOT NULL"), *values.columns, records="count(*)"
    )


def count_records(parsed: DataFrame, *keys: str) -> DataFrame:
    """Count files, valid and rejected records, and files missing a required column, per key."""
    return aggregate(
        parsed,
        *keys,
        files="count_if(status = 'header')",
        loaded_rows="count_if(status = 'good')",
        rejected_rows="count_if(status = 'bad')",
        incomplete_files="count_if(status = 'header' AND problem IS NOT NULL)",
    )


def deduplicate_roster(records: DataFrame) -> DataFrame:
    """Keep each member's record from their latest file, breaking ties by latest signup date."""
    value_columns = [
        name for name in records.columns if name not in ("file_id", "member_id")
    ]
    members = aggregate(
        records.filter("member_id IS NOT NULL"),
        "member_id",
        latest=f"max(struct(file_id, {', '.join(value_columns)}))",
    )
    return project(members, "member_id", *(f"latest.{name}" for name in value_columns))
