"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from tests.comparison import assert_same_rows, data_dir, get_query_plan
from tests.llm.samples import PYTHON_OPERATORS, make_docs_df, with_conflicting_columns
from upliftspark.errors import InputError
from upliftspark.llm import queries
from upliftspark.llm.pii.detector import (
    default_detector,
    find_personal_data,
    fit_detector,
    redact,
)
from upliftspark.llm.pii.examples import generate_synthetic_examples
from upliftspark.sources.tables import read_table


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text: str) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def test_high_confidence_spans_match_reference_rules(spark, detector):
    rng = random.Random(9)
    fragments = [*"@@..+ -_(a1🩺\n", "a@b.c", "1.2.3", "256", "0007"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100 99"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    result_df = find_personal_data(make_docs_df(spark, enumerate(texts)), detector)
    assert not PYTHON_OPERATORS.search(get_query_plan(result_df))
    for row in result_df.collect():
        assert [
            span[:3] for span in row.pii_spans if span.certain
        ] == find_high_confidence_spans(row.text)


def test_context_distinguishes_pii_from_similar_values(spark, detector):
    key = "9f8a7c6e5d4b3a291807f6e5d4c3b2a190817263"
    number = "5303 9172 6640 2217"
    expected_redactions = {
        f'export TOKEN="{key}"': 'export TOKEN="[SECRET]"',
        f"My card is {number}, thanks": "My card is [ACCOUNT], thanks",
        "Please call 415-555-0132 soon": "Please call [TEL] soon",
        "Their SSN is 078-05-1120.": "Their SSN is [SSN].",
        "Pay to DE89 3704 0044 0532 0130 00": "Pay to [IBAN]",
        "Write to jo [at] example [dot] org": "Write to [MAILBOX]",
        "🩺 jo@example.org, 10.0.0.1 or +1 (555) 010-0199": "🩺 [EMAIL], [IP] or [PHONE]",
    }
    non_pii_texts = [
        f"Fixed in commit {key}",
        f"Your order {number} has left",
        "We met at 10:45:30 in 2019, with version 3.11.4 and 1 200 000 people",
        "Look at this. It has no data at all.",
    ]
    texts = [*expected_redactions, *non_pii_texts]
    redacted_df = redact(make_docs_df(spark, enumerate(texts)), detector)
    assert_same_rows(
        redacted_df, enumerate(expected_redactions.get(text, text) for text in texts)
    )


def test_recall_and_false_positive_rate_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 9_500).offset(8_000)
    rows = find_personal_data(held_out_df, detector).collect()
    positive_rows = [row for row in rows if row.spans]
    true_positives = sum(
        tuple(row.spans[0]) in [span[1:3] for span in row.pii_spans]
        for row in positive_rows
    )
    false_positives = sum(
        not span.certain for row in rows if not row.spans for span in row.pii_spans
    )
    assert true_positives / len(positive_rows) > 0.95
    assert false_positives / (len(rows) - len(positive_rows)) < 0.03


def test_handles_edge_cases_and_long_repetitive_text(spark, detector):
    repetitive_text = " ".join(
        fragment * 100_000 for fragment in ("a", "1", "1-", "a.", "+1")
    )
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f"{repetitive_text} @", f"{repetitive_text} @"),
    ]
    cases += [
        (None, "a@b.c " * 20_000, "[EMAIL] " * 20_000),
        *[(4, "1.2.3.4@b.c", "[EMAIL]")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [case[:2] for case in cases])
    )
    redacted_df = redact(docs_df, detector)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, _, text in cases],
    )
    assert redact(docs_df.limit(0), detector).count() == 0


def test_fit_requires_positive_and_negative_candidates(spark):
    with pytest.raises(InputError, match="right and wrong"):
        fit_detector(generate_synthetic_examples(spark, 100).filter("size(spans) = 0"))


def test_query_matches_reference_rules_on_sample_documents(
    spark, detector, monkeypatch
):
    monkeypatch.setattr(queries, "default_detector", lambda spark: detector)
    input_dir = data_dir("sf0.01")
    texts = dict(
        read_table(spark, input_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, input_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = find_high_confidence_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(reported_spans.split(","))
        assert bool(reported_spans) == bool(
            spans or re.search(r"(?i)[0-9a-f]{40}|\d{16}", texts[doc_id])
        )
