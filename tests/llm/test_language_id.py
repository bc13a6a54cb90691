"""Tests that compression-based language ID labels held-out documents and rejects ambiguous ones."""

import random
import zlib
from itertools import batched

import pytest
import zstandard

from tests.comparison import assert_same_rows, data_dir
from tests.llm.samples import make_docs_df, with_conflicting_columns, words
from upliftspark.errors import InputError
from upliftspark.llm import queries
from upliftspark.llm.language_id import (
    LanguageSettings,
    drop_unidentified,
    fit_dictionaries,
    identify_language,
)
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.tables import read_table

# Two synthetic languages.
VOCABULARIES = {lang: words(300, lang) for lang in ("ka", "zu")}


def make_language_text(lang: str, num_words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, make_language_text(lang, 40, seed))
        for lang in VOCABULARIES
        for seed in range(60)
    ]
    rows += [(None, "no label"), ("empty", ""), ("null", None), ("digits", "123")]
    return create_small_dataframe(spark, rows, "lang string, text string")


def test_held_out_documents_are_identified(spark):
    input_dir = data_dir("sf0.01")
    docs_pdf = read_table(spark, input_dir, "documents").toPandas()
    docs_pdf = docs_pdf.merge(
        queries.document_languages(spark, input_dir).toPandas(), validate="1:1"
    )
    assert docs_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in docs_pdf.doc_id
    ]
    assert docs_pdf.score.between(0, 1).all()
    held_out_pdf = docs_pdf[docs_pdf.held_out]
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.96
    assert held_out_pdf.rejected[held_out_pdf.n_chars > 300].mean() < 0.02


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    relabel_expr = "IF(crc32(STRING(doc_id)) % 5 = 0, 'other', lang) AS lang"
    docs_df = read_table(spark, input_dir, "documents").selectExpr(
        "doc_id", "text", relabel_expr
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    before_df, after_df = (
        queries.document_languages(spark, path) for path in (input_dir, str(tmp_path))
    )
    assert_same_rows(after_df, before_df.collect())


def test_predictions_match_brute_force_compression(spark):
    docs_df = read_table(spark, data_dir("sf0.001"), "documents")
    dictionaries = fit_dictionaries(docs_df.where("doc_id % 2 = 0"))
    expected = []

    def get_compressed_size(chunk: bytes, dictionary: bytes) -> int:
        lowercased = dictionary.decode().lower().encode()
        zstd_dict = zstandard.ZstdCompressionDict(
            lowercased, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(5, zstd_dict, write_content_size=False)
        return len(compressor.compress(chunk + bytes(64)))

    for doc in docs_df.collect():
        chunks = [bytes(chunk) for chunk in batched(doc.text.lower().encode(), 2_048)]
        (best_size, lang), (second_best_size, _), *_ = sorted(
            (
                sum(
                    get_compressed_size(chunk, dictionary)
                    - get_compressed_size(b"", b"")
                    for chunk in chunks
                ),
                lang,
            )
            for lang, dictionary in dictionaries.items()
        )
        lang, margin = (
            (lang, 1 - best_size / second_best_size)
            if any(map(str.isalpha, doc.text))
            else ("und", 0)
        )
        expected.append((doc.doc_id, lang, margin, margin < 0.02))
    predictions_df = identify_language(docs_df, dictionaries).select(
        "doc_id", "lang_pred", "score", "rejected"
    )
    assert_same_rows(predictions_df, expected)


def test_handles_edge_cases_and_ambiguous_texts(spark, labelled):
    mostly_zu = f"{make_language_text('ka', 2_000, 100)} {make_language_text('zu', 60_000, 101)}"
    accepted_cases = [
        (1, make_language_text("ka", 30, 102).upper(), "ka"),
        (None, mostly_zu, "zu"),
    ] * 2
    rejected_cases = [
        (2, None, "und"),
        (3, "", "und"),
        (4, "12 ?! 🩺", "und"),
        (5, "Ωμέγα", "ka"),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [case[:2] for case in accepted_cases + rejected_cases])
    )
    dictionaries = fit_dictionaries(labelled)

    assert_same_rows(
        identify_language(docs_df, dictionaries).select(
            "doc_id", "text", "lang_pred", "rejected"
        ),
        [(*case, False) for case in accepted_cases]
        + [(*case, True) for case in rejected_cases],
    )
    identified_df = drop_unidentified(docs_df, dictionaries)
    assert (identified_df.dtypes, identified_df.count()) == (
        docs_df.dtypes,
        len(accepted_cases),
    )
    assert identify_language(docs_df.limit(0), dictionaries).count() == 0


def test_identifies_texts_too_short_to_benefit_from_compression(spark, labelled):
    rows = [
        (lang, make_language_text(lang, 2, seed))
        for lang in VOCABULARIES
        for seed in range(200, 230)
    ]
    docs_df = create_small_dataframe(spark, rows, "lang string, text string")
    predictions_df = identify_language(docs_df, fit_dictionaries(labelled))
    assert predictions_df.where(
        "lang_pred = lang AND NOT rejected"
    ).count() > 0.9 * len(rows)


def test_single_dictionary_uses_baseline_and_no_dictionaries_rejects_all(
    spark, labelled
):
    docs_df = make_docs_df(
        spark, [(1, make_language_text("ka", 30, 103)), (2, "Ωμέγα")]
    )
    only_ka = fit_dictionaries(labelled.where("lang = 'ka'"))
    assert_same_rows(drop_unidentified(docs_df, only_ka).select("doc_id"), [(1,)])
    unidentified_df = identify_language(docs_df, fit_dictionaries(labelled.limit(0)))
    assert_same_rows(
        unidentified_df.select("lang_pred", "score", "rejected"),
        [("und", 0.0, True)] * 2,
    )


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(labelled):
    settings = LanguageSettings(5, dictionary_bytes=800)
    labelled_rows = set(labelled.collect())
    dictionaries = fit_dictionaries(labelled, settings)
    sampled_rows = [
        (lang, line.decode())
        for lang, text in dictionaries.items()
        for line in text.splitlines()
    ]
    assert len(sampled_rows) == 2 * 3 and labelled_rows.issuperset(sampled_rows)
    for byte_budget, expected_count in ((1, 1), (10**6, 5)):
        dictionary = fit_dictionaries(
            labelled, LanguageSettings(5, dictionary_bytes=byte_budget)
        )["ka"]
        assert len(dictionary.split(b"\n")) == expected_count
    assert (
        fit_dictionaries(labelled.union(labelled).repartition(5), settings)
        == dictionaries
    )
    with pytest.raises(InputError, match="languages has more than 1"):
        fit_dictionaries(labelled, LanguageSettings(max_languages=1))
