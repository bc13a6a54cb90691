"""Tests that fingerprints match a reference implementation and approximate Jaccard similarity."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, data_dir, get_query_plan
from tests.llm.samples import make_docs_df, make_text, with_conflicting_columns, words
from upliftspark.llm import queries
from upliftspark.llm.fingerprints import (
    FingerprintSettings,
    Sketcher,
    to_hex,
    compare_edits,
    estimate_jaccard,
    with_fingerprint,
)
from upliftspark.llm.successors import with_next_row
from upliftspark.llm.words import BASE, WordHasher, mix64
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.tables import read_table


def jaccard(first: str, second: str) -> float:
    def get_shingles(text: str) -> set:
        tokens = re.findall(r"[^\W_]+", text.casefold())
        return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}

    return len(get_shingles(first) & get_shingles(second)) / len(
        get_shingles(first) | get_shingles(second)
    )


def near_edited(spark, pairs, settings=FingerprintSettings()) -> np.ndarray:
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, edited_text string"
    )
    similarity_df = compare_edits(with_fingerprint(docs_df, settings), settings)
    return np.array(sorted(similarity_df.select("doc_id", "near_edited").collect()))[
        :, 1
    ]


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (192, 1), (12, 16)])
def test_densification_and_bit_packing_match_sequential_probing(bins, bits):
    sketcher = Sketcher(FingerprintSettings(bins=bins, bits=bits))
    hasher = WordHasher()
    texts = [make_text(count, count) for count in (1, 5, 6, 40, 300, 5_000)]
    for text, fingerprint in zip(
        texts, sketcher.fingerprints(texts).to_pylist(), strict=True
    ):
        min_hashes, packed = {}, 0
        for value in sorted(
            hasher.shingles([text], 5, keep_short=True).hashes.tolist()
        ):
            min_hashes.setdefault((value >> 32) * bins >> 32, value)
        for bin_idx in range(bins):
            source_bin = next(
                probe
                for probe in [bin_idx, *sketcher.probes[bin_idx]]
                if probe in min_hashes
            )
            salted = np.array(
                [(min_hashes[source_bin] + bin_idx * BASE) % 2**64], np.uint64
            )
            packed |= int(mix64(salted)[0]) % 2**bits << bin_idx * bits
        assert np.array(fingerprint).tobytes() == packed.to_bytes(
            bins * bits // 8, "little"
        )


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("shingles", [4, 40, 2_000])
def test_jaccard_estimate_is_unbiased_regardless_of_empty_bins(spark, shingles, bits):
    word_lists = [words(shingles * 3 // 2 + 4, seed) for seed in range(150)]
    pairs = [
        (" ".join(tokens[: shingles + 4]), " ".join(tokens[-shingles - 4 :]))
        for tokens in word_lists
    ]
    errors = near_edited(spark, pairs, FingerprintSettings(bits=bits)) - jaccard(
        *pairs[0]
    )
    assert jaccard(*pairs[0]) == pytest.approx(1 / 3)
    assert abs(errors.mean()) < 4 * errors.std() / len(errors) ** 0.5
    assert errors.std() < {1: 0.075, 4: 0.05}[bits]


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(make_text(3, seed), make_text(3, -seed)) for seed in range(1, 300)]
    assert near_edited(spark, pairs).max() < 0.08


def test_jaccard_estimate_is_accurate_on_truncated_sample_documents(spark):
    texts = [
        row.text
        for row in read_table(spark, data_dir("sf0.001"), "documents").collect()
    ]
    pairs = [(text, text[: len(text) * 3 // 4]) for text in texts]
    errors = near_edited(spark, pairs) - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.01 and abs(errors).max() < 0.15


def test_query_compares_each_document_with_next(spark, tmp_path):
    texts = [make_text(count, "same start") for count in (400, 400, 300, 100, 3)] + [
        None
    ]
    make_docs_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.document_fingerprints(spark, str(tmp_path)).collect())
    expected = [
        jaccard(a or "", b or "")
        for a, b in zip(texts, texts[1:] + texts[:1], strict=True)
    ]
    assert [row.near_next for row in rows] == pytest.approx(expected, abs=0.12)
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


def test_handles_edge_case_rows(spark):
    long_text = make_text(200_000, "long")
    similar_pairs = [
        (None, ""),
        ("?!", "?!"),
        ("Two words", "two, WORDS"),
        (long_text, f"{long_text} more"),
    ]
    dissimilar_pairs = [
        ("", "?!"),
        ("?!", "..."),
        ("two words", "two others"),
        (long_text, long_text[:3_000]),
    ]
    scores = near_edited(spark, similar_pairs + dissimilar_pairs)
    assert (
        scores[: len(similar_pairs)].min() > 0.99
        and 0 <= scores[len(similar_pairs) :].max() < 0.08
    )

    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(1, "same"), (1, "same"), (None, "Same")])
    )
    fingerprinted_df = with_fingerprint(docs_df, output="sketch")
    assert (
        fingerprinted_df.columns == docs_df.columns
        and get_query_plan(fingerprinted_df).count("Exchange") == 1
    )
    null_fingerprint = lit(None).cast("array<long>")
    summary_df = fingerprinted_df.groupBy(
        to_hex("sketch"), estimate_jaccard("sketch", null_fingerprint)
    ).count()
    ((hex_fingerprint, similarity, row_count),) = summary_df.collect()
    assert re.fullmatch("[0-9a-f]{256}", hex_fingerprint) and (
        similarity,
        row_count,
    ) == (None, 3)
    assert with_fingerprint(docs_df.limit(0)).count() == 0


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_pairs_each_row_with_next_by_id_in_one_shuffle(spark, count):
    ids = [-(2**63), 2**63 - 1, *range(-700, 2_000, 7), *range(2_000, 2_200)][:count]
    rows = sorted(
        [(doc_id, f"text {doc_id}") for doc_id in ids]
        + [(doc_id, "again") for doc_id in ids[5::9]] * 2
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*rows, (None, "no id"), (None, None)])
    )
    paired_df = with_next_row(docs_df, ["text"])
    expected = [(*row, rows[(i + 1) % len(rows)][1]) for i, row in enumerate(rows)]
    expected += [(None, "no id", None), (None, None, None)]
    assert_same_rows(paired_df.select("doc_id", "text", "next_text"), expected)
    assert paired_df.columns == [*docs_df.columns, "next_text"]
    assert (
        get_query_plan(paired_df).count("Exchange")
        == get_query_plan(docs_df).count("Exchange") + 1
    )
