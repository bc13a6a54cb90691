"""SQL expressions for splitting CSV text stored in a column and strictly parsing its fields.

Fields are comma-delimited and records end in LF or CRLF. A double-quoted field may contain commas,
line breaks and doubled quotes. Backslashes are literal. A quote is also literal unless it starts a
field and its matching quote ends one, so a stray quote never corrupts subsequent records. The
patterns are possessive, so they run in linear time and need no stack regardless of field length.
Repeated characters use ``(?>x+)``, which Java matches in a tighter loop than ``x++``.
"""

from __future__ import annotations

from upliftspark.functions.sql import literal

_QUOTED_TEXT = r'(?:(?>[^"]+)|"")*+'
_LINE_END = r"\r?(?:\n|\z)"
_CLOSING_QUOTE = f'"(?=,|{_LINE_END})'
_PLAIN_FIELD = r"(?:(?>[^,\r\n]+)|\r(?!\n|\z))*+"
_FIELD = f'(?>"{_QUOTED_TEXT}{_CLOSING_QUOTE}|{_PLAIN_FIELD})'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_RECORD = f"{_BYTE_ORDER_MARK}({_FIELD}(?:,{_FIELD})*+){_LINE_END}"

# Matches a field with no doubled quotes, plus its comma. The capture excludes enclosing quotes.
_UNESCAPED_FIELD = r'"?((?<!")(?>[^,]*)|(?<=")(?:(?>[^"]*)|[^,]*)(?=",))"?,'

_OPEN_FIELD = rf'"{_QUOTED_TEXT}\z'
_ENDS_IN_OPEN_FIELD = f"(?:(?!{_OPEN_FIELD}){_FIELD},)*+{_OPEN_FIELD}"

# Matches a single-line record that Spark's CSV reader splits the same way as these patterns. Spark
# differs on bare carriage returns, NUL, byte order marks, and whitespace-only or very wide lines.
_WELL_FORMED_FIELD = r'(?>"(?:(?>[^"\r\x00]+)|"")*+"|(?!")[^,\r\x00]*)'
_IRREGULAR_LINE_START = r"\x{FEFF}|(?!\r\z)[\x00-\x20]++\z"
_PLAIN_LINE = rf"\A(?!{_IRREGULAR_LINE_START}){_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD}){{0,999}}+\r?\z"

_DATE_FIELD = r'(?:\A|,)"?[0-9]{4}-[0-9]{2}-[0-9]{2}'

# Required field format for each declared type. Integer columns are 0/1 labels.
VALUE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "int": r"\A[01]\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z",
}
LENIENT_VALUE_PATTERNS = VALUE_PATTERNS | {
    "bigint": r"\A-?[0-9]+(\.0+)?\z",
    "timestamp_ntz": (
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
    ),
}


def split_records(text: str) -> str:
    """Split a file's contents into records, without line endings."""
    return f"regexp_extract_all({text}, {literal(_RECORD)}, 1)"


def is_plain(line: str) -> str:
    """Check whether a line is empty or a well-formed single-line record."""
    return f"{line} RLIKE {literal(_PLAIN_LINE)}"


def looks_whole(line: str) -> str:
    """Check for an even quote count and a date field, a heuristic for a complete record."""
    quote_count = f"""octet_length({line}) - octet_length(replace({line}, '"'))"""
    return f"({quote_count}) % 2 = 0 AND {line} RLIKE {literal(_DATE_FIELD)}"


def strip_line_ending(line: str) -> str:
    """Strip the trailing carriage return left by splitting on line feeds."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def has_unpaired_quote(line: str) -> str:
    """Check whether a line has an unescaped quote that could open or close a quoted field."""
    return f"""contains({line}, '"') AND {line} NOT RLIKE {literal(rf"\A{_QUOTED_TEXT}\z")}"""


def opens_field(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return f"{line} RLIKE {literal(rf'\A{_ENDS_IN_OPEN_FIELD}')}"


def closes_field(line: str) -> str:
    """Check whether a line starting inside a quoted field properly closes that field."""
    return f"{line} RLIKE {literal(rf'\A{_QUOTED_TEXT}{_CLOSING_QUOTE}')}"


def reopens_field(line: str) -> str:
    """Check whether a line starting inside a quoted field ends inside another one."""
    return f"{line} RLIKE {literal(rf'\A{_QUOTED_TEXT}",{_ENDS_IN_OPEN_FIELD}')}"


def fields_of(record: str) -> str:
    """Split a record into fields and remove CSV quoting.

    Most records need only a split or one regex. Only doubled quotes require a per-field transform.
    """
    simple_fields = (
        f"regexp_extract_all(concat({record}, ','), {literal(_UNESCAPED_FIELD)}, 1)"
    )
    fields = f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1)"
    is_quoted = """startswith(field, '"') AND endswith(field, '"') AND field != '"' """
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted_fields = (
        f"transform({fields}, field -> IF({is_quoted}, {unescaped}, field))"
    )
    return f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
                    WHEN NOT contains({record}, '""') THEN {simple_fields} ELSE {unquoted_fields} END"""


def format_record(fields: str) -> str:
    """Join fields into a CSV record, quoting them where needed."""
    quoted = """concat('"', replace(field, '"', '""'), '"')"""
    needs_quotes = f"""field RLIKE {literal(r'[",\r\n]')}"""
    return f"array_join(transform({fields}, field -> IF({needs_quotes}, {quoted}, field)), ',')"


def parse_value(data_type: str, text: str, lenient: bool = False) -> str:
    """Parse text as ``data_type``; null if it is malformed or out of range.

    Lenient mode truncates an ID such as ``12.0`` at the decimal point, because parsing a long ID
    as a float would lose precision.
    """
    if data_type == "string":
        return text
    pattern = (LENIENT_VALUE_PATTERNS if lenient else VALUE_PATTERNS)[data_type]
    value = (
        f"substring_index({text}, '.', 1)"
        if lenient and data_type == "bigint"
        else text
    )
    return (
        f"IF({text} RLIKE {literal(pattern)}, try_cast({value} AS {data_type}), NULL)"
    )
