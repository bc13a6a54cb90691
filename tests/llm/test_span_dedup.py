"""Tests that span deduplication removes repeated spans and keeps the first occurrence."""

import random
import re

import pytest

from tests.comparison import assert_same_rows, data_dir
from tests.llm.samples import make_docs_df, make_text, with_conflicting_columns, words
from upliftspark.llm import queries
from upliftspark.llm.span_dedup import SpanSettings, remove_repeated_spans
from upliftspark.llm.words import WordHasher
from upliftspark.sources.tables import read_table

SENTENCE = re.compile(r"(?s).*?(?:[.!?]\s+|\n\s*|\Z)")
WORD = re.compile(r"[^\W_]+")
HASHER = WordHasher()
ANCHOR_WORDS = 4
PASSAGE = "".join(f"{make_text(9, number)}. " for number in range(4))


def brute_force_spans(text: str, settings: SpanSettings) -> list[tuple]:
    """Return (start, end, words) for every span by scanning all sentences and passages."""
    word_matches = list(WORD.finditer(text))
    sentences, word_offset = [], 0
    for match in SENTENCE.finditer(text):
        if count := len(WORD.findall(match[0])):
            sentences.append(
                (match.start(), match.end(), word_offset, word_offset + count)
            )
            word_offset += count

    sentence_spans = set()
    for first_sentence, (start, _, low, _) in enumerate(sentences):
        for count, (_, end, prev_high, high) in enumerate(
            sentences[first_sentence:], start=1
        ):
            is_complete = (
                count >= settings.sentences and high - low >= settings.min_words
            )
            if is_complete or prev_high - low < settings.enough_words <= high - low:
                sentence_spans.add((start, end, low, high))
            if is_complete:
                break
    for count, (start, _, low, _) in enumerate(reversed(sentences), start=1):
        _, end, _, high = sentences[-1]
        is_complete = count >= settings.sentences and high - low >= settings.min_words
        if is_complete or high - low >= settings.enough_words:
            sentence_spans.add((start, end, low, high))
            break

    span_size = settings.enough_words
    passage_size = settings.passage_words
    fallback_spans = set()
    word_starts = [*(word.start() for word in word_matches), len(text)]
    hashes = HASHER.words([text]).hashes.tolist()
    for offset in range(len(word_matches) - passage_size + 1 if passage_size else 0):
        if not any(
            offset < low and high < offset + passage_size
            for *_, low, high in sentence_spans
        ):
            anchors = range(offset, offset + passage_size - ANCHOR_WORDS + 1)
            anchor = min(
                anchors, key=lambda i: sum(hashes[i : i + ANCHOR_WORDS]) % 2**64 >> 32
            )
            low = offset + (anchor - offset) % (passage_size - span_size + 1)
            if not any(span[2:] == (low, low + span_size) for span in sentence_spans):
                fallback_spans.add(
                    (
                        word_starts[low],
                        word_starts[low + span_size],
                        low,
                        low + span_size,
                    )
                )
    return [
        (start, end, tuple(word[0].lower() for word in word_matches[low:high]))
        for start, end, low, high in sorted(sentence_spans | fallback_spans)
    ]


def brute_force_dedup(
    texts: dict[int, str], settings: SpanSettings = SpanSettings()
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        removed_offsets, duplicate_count = set(), 0
        for start, end, span in brute_force_spans(text, settings):
            if span in seen:
                removed_offsets.update(range(start, end))
                duplicate_count += 1
            seen.add(span)
        deduped_text = "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        results.append((doc_id, deduped_text, duplicate_count, len(removed_offsets)))
    return results


def test_matches_brute_force_on_sample_documents(spark):
    docs_df = read_table(spark, data_dir("sf0.001"), "documents").select(
        "doc_id", "text"
    )
    expected = brute_force_dedup(dict(docs_df.collect()))
    assert any(removed_chars for *_, removed_chars in expected)
    assert_same_rows(queries.repeated_passages(spark, data_dir("sf0.001")), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("passage_words", [None, 15])
def test_matches_brute_force_with_frequent_duplicates_and_skew(spark, passage_words):
    rng = random.Random(5)
    pool = [
        make_text(size, size) + end
        for size in (1, 2, 4, 9)
        for end in (". ", "! 🩺 ", "\n\n")
    ]
    texts = {
        doc_id: "".join(rng.choices(pool, k=rng.randrange(12)))
        for doc_id in range(-20, 40)
    }
    texts |= {
        doc_id: f"{make_text(3, doc_id)}.\n{PASSAGE}{make_text(3, -doc_id)}"
        for doc_id in range(100, 350)
    }
    settings = SpanSettings(
        sentences=3, min_words=6, enough_words=12, passage_words=passage_words
    )
    deduped_df = remove_repeated_spans(make_docs_df(spark, texts.items()), settings)
    assert_same_rows(deduped_df, brute_force_dedup(texts, settings))


def test_detects_only_long_passages_regardless_of_sentence_boundaries(spark):
    rng = random.Random(3)
    texts = {}
    duplicate_passages = {}
    for index in range(60):
        passage = words(51, f"passage {index}")
        for position in rng.sample(range(51), index % 5):
            passage[position] += "."
        long_text = " ".join(passage)
        short_text = make_text(39, f"short {index}")
        duplicate_passages[200 + index] = long_text
        for base_id, middle in (
            (0, short_text),
            (100, long_text),
            (200, long_text),
            (300, short_text),
        ):
            padding = (
                make_text(rng.randrange(1, 60), (base_id, index, side)) for side in "ab"
            )
            texts[base_id + index] = f" {middle} ".join(padding)
    for row in remove_repeated_spans(make_docs_df(spark, texts.items())).collect():
        if row.doc_id in duplicate_passages:
            prefix, suffix = texts[row.doc_id].split(duplicate_passages[row.doc_id])
            assert row.removed_chars >= len(make_text(20, 0))
            assert row.text.startswith(prefix) and row.text.endswith(suffix.lstrip())
        else:
            assert row.text == texts[row.doc_id]


def test_removes_short_trailing_sentences_of_duplicate_passage(spark):
    def make_sentences(*sizes: int) -> str:
        return "".join(
            f"{make_text(size, (sizes, index))}. " for index, size in enumerate(sizes)
        )

    cases = []
    for passage in (make_sentences(45, 3, 2), make_sentences(22, 21, 4)):
        unique_text = f"{make_text(5, passage)}. "
        cases += [
            (passage, passage),
            (passage, ""),
            (unique_text + passage + unique_text, unique_text + unique_text),
        ]
    for duplicate in (
        make_sentences(45, 4),
        make_sentences(20, 15, 10, 3, 2, 2),
        make_sentences(9, 9, 9, 1, 1),
    ):
        cases += [(duplicate, duplicate), (duplicate, "")]
    texts, expected_texts = zip(*cases, strict=True)
    deduped_df = remove_repeated_spans(make_docs_df(spark, enumerate(texts)))
    assert_same_rows(
        deduped_df.select("doc_id", "text"), list(enumerate(expected_texts))
    )


def test_fallback_span_is_not_a_duplicate_of_its_own_sentence(spark):
    texts = [
        (
            doc_id,
            f'{make_text(9, -doc_id)}. "{make_text(40, doc_id)}." ({make_text(9, doc_id / 2)})',
        )
        for doc_id in range(1, 40)
    ]
    assert (
        remove_repeated_spans(make_docs_df(spark, texts))
        .filter("removed_chars > 0")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    long_text = ". ".join(make_text(7, n) for n in range(10, 20_000))
    one_sentence = make_text(55, "one")
    cases = [
        (None, PASSAGE, PASSAGE),
        *[(1, PASSAGE, PASSAGE)] * 2,
        (2, f"Mine. {PASSAGE.upper()}And mine", "Mine. And mine"),
        (2, "Another text under the same id.", "Another text under the same id."),
        (3, f"{long_text}. {PASSAGE}", f"{long_text}. "),
        (4, one_sentence, one_sentence),
        (5, f"Before\n{one_sentence}\nafter", "Before\nafter"),
        *[(doc_id, "Yes. No. Maybe.", "Yes. No. Maybe.") for doc_id in (6, 7)],
        (8, None, None),
        (9, "", ""),
        (10, long_text, ""),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [case[:2] for case in cases])
    )
    deduped_df = remove_repeated_spans(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_repeated_spans", "removed_chars"]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "cuts"),
        [(doc_id, expected, "mine") for doc_id, _, expected in cases],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_docs_df(spark, [])).count() == 0
