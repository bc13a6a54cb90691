"""SQL expressions that extract candidate PII spans and their format and context features.

Every pattern is possessive or anchored to the start of a character run, so matching takes linear
time and constant stack space, even on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from upliftspark.functions.sql import array, literal, struct
from upliftspark.llm.expressions import between, to_utf32, let, prefix_sums

CONTEXT_CHARS = 32

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN = """aggregate(
    sequence(1, length(digits)), 0,
    (total, at) -> total + INT(IF(
        at % 2 = 1,
        substring(digits, -at, 1),
        translate(substring(digits, -at, 1), '0123456789', '0246813579')))) % 10 = 0"""


class CandidateGenerator(NamedTuple):
    """A rule selecting the leftmost matches of ``pattern`` whose ``value`` satisfies ``valid``.

    ``needs`` is a cheap prefilter that must hold for every text containing a match.
    """

    kind: str
    pattern: str
    valid: str = "TRUE"
    needs: str = "has_digit"


# Well-formed emails, IPv4 addresses, card numbers and international phone numbers. These are
# always treated as PII.
CERTAIN_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(source, '@')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> nvl(try_cast(part AS INT) <= 255, FALSE))",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        let(
            f"IF(length(digits) >= 12 AND length(digits) <= 19, {_LUHN}, FALSE)",
            digits=_DIGITS,
        ),
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"{_DIGITS} RLIKE '^.{{9,15}}$'"
    ),
)

# Broad patterns that also match order numbers, checksums, times, etc. The model classifies these.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "account",
        r"(?<!\w)(?:[0-9]{4}([ .-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}|[0-9]{12,19})(?!\w)",
    ),
    CandidateGenerator(
        "tel",
        r"(?<![\w+])(?:(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}"
        r"|0[0-9](?:[ .][0-9]{2}){4}|[0-9]{9,11})(?!\w)",
    ),
    CandidateGenerator("ssn", r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "device", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+=*+",
        "value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'",
    ),
    CandidateGenerator(
        "mailbox",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[a-z0-9-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z][a-z0-9-]++)++",
        f"value RLIKE {literal(r'(?i)[\[(]| dot ')}",
        f"source RLIKE {literal(r'(?i)[\[(](?:at|dot)[\])]| dot ')}",
    ),
)

PII_KINDS = tuple(
    generator.kind for generator in (*CERTAIN_GENERATORS, *AMBIGUOUS_GENERATORS)
)

# Context keywords that typically precede PII, and those that precede other numbers and codes.
PII_KEYWORDS = (
    "account acct address amex bank bearer call card cell contact credential email fax iban key"
    " mail mastercard mobile passwd password phone secret security ssn tel telephone token visa"
).split()
NON_PII_KEYWORDS = (
    "barcode build checksum commit digest ean hash invoice isbn item md5 model order part ref"
    " revision serial sha1 sha256 sku ticket timestamp total tracking uuid version visit"
).split()


def _keyword_distance_sql(keywords: Sequence[str]) -> str:
    pattern = literal(f"(?is)^.*(?<![a-z])(?:{'|'.join(keywords)})s?(?![a-z])")
    return f"IF(before RLIKE {pattern}, length(regexp_replace(before, {pattern}, '')), {CONTEXT_CHARS})"


def _regex_flag_sql(text: str, pattern: str) -> str:
    return f"INT({text} RLIKE {literal(pattern)})"


FEATURES = {
    "generator": "span.kind_no",
    "chars": "length(value)",
    "digits": "regexp_count(value, '[0-9]')",
    "capitals": "regexp_count(value, '[A-Z]')",
    "separators": "regexp_count(value, '[^A-Za-z0-9]')",
    "class_changes": "regexp_count(value, '[0-9]++|[a-z]++|[A-Z]++') / length(value)",
    "is_hex": _regex_flag_sql("value", "(?i)^[0-9a-f-]++$"),
    "has_brackets": _regex_flag_sql("value", r"[\[(]"),
    "has_dots": _regex_flag_sql("value", "[.]"),
    "has_leading_zero": _regex_flag_sql("value", r"^\(?0"),
    "has_key_prefix": _regex_flag_sql(
        "value", "^(?:A[KS]IA|AIza|gh[opsu]_|[ps]k[_-]|xox[abp]-)"
    ),
    "since_personal_cue": "personal",
    "since_other_cue": "other",
    "nearer_cue": "signum(other - personal)",
    "is_assigned": _regex_flag_sql("before", r"""[=:] ?["']?$"""),
    "is_in_link": _regex_flag_sql("before", r"(?:://|www\.)\S*$"),
    "is_fraction": _regex_flag_sql("before", "[0-9][.,]$"),
    "has_unit": _regex_flag_sql(
        "after", r"(?i)^(?:[.,][0-9]| (?:bytes|eur|km|ms|people|units|usd)\b)"
    ),
}

_EMPTY_SPANS = "CAST(array() AS array<struct<start: int, kind_no: int, end: int>>)"


def span_kind_sql(span: str) -> str:
    return f"{array(map(literal, PII_KINDS))}[{span}.kind_no]"


def candidate_spans_sql(text: str, generators: Sequence[CandidateGenerator]) -> str:
    """Build SQL for all generators' spans (``start``, ``kind_no``, ``end``), which may overlap."""
    span_arrays = ", ".join(
        f"IF({gen.needs}, {_match_spans_sql(gen)}, {_EMPTY_SPANS})"
        for gen in generators
    )
    return let(
        f"concat({span_arrays})",
        source=f"nvl(STRING({text}), '')",
        has_digit="source RLIKE '[0-9]'",
    )


def span_features_sql(text: str, spans: str) -> str:
    """Build SQL that maps each of ``spans`` to a struct of ``span`` and ``features``."""
    start, end = "span.start", "span.end"
    features = let(
        struct(**{name: f"DOUBLE({sql})" for name, sql in FEATURES.items()}),
        value=between("points", start, end),
        before=between("points", f"greatest({start} - {CONTEXT_CHARS}, 0)", start),
        after=between("points", end, f"{end} + {CONTEXT_CHARS}"),
        personal=_keyword_distance_sql(PII_KEYWORDS),
        other=_keyword_distance_sql(NON_PII_KEYWORDS),
    )
    return let(
        f"transform(asked, span -> {struct(span='span', features=features)})",
        asked=spans,
        points=f"IF(size(asked) > 0, {to_utf32(text)}, NULL)",
    )


def _match_spans_sql(generator: CandidateGenerator) -> str:
    """Build SQL for valid match spans, deriving offsets from cumulative match and gap lengths."""
    pattern = literal(generator.pattern)
    span = struct(
        start="ends[i + 1] - length(value)",
        kind_no=str(PII_KINDS.index(generator.kind)),
        end="ends[i + 1]",
    )
    return let(
        f"array_compact(transform(found, (value, i) -> IF({generator.valid}, {span}, NULL)))",
        found=f"regexp_extract_all(source, {pattern}, 0)",
        gaps=f"IF(size(found) > 0, split(source, {pattern}, -1), NULL)",
        ends=prefix_sums(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))"
        ),
    )
