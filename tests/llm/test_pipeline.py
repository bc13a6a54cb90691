"""Tests that each pipeline stage is applied and that clean documents pass through all stages."""

import random

import pytest

import corpus_pipeline
from tests.comparison import data_dir
from tests.llm.samples import with_conflicting_columns
from upliftspark.errors import InputError
from upliftspark.llm.bpe import Vocabulary
from upliftspark.llm.language_id import fit_dictionaries, save_dictionaries
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.tables import read_table, stored


@pytest.fixture(scope="module")
def given(spark):
    return read_table(spark, data_dir("sf0.001"), "documents")


def test_each_stage_removes_injected_bad_data(spark, given, tmp_path):
    english_df = given.filter(
        "lang = 'en' AND n_chars > 1500 AND text RLIKE '^[A-Za-z .,\\n]*$'"
    )
    source_texts = sorted({row.text for row in english_df.collect()})
    source_texts.sort(key=lambda text: -len(set(text.split())))
    clean_text, item_prefix, pii_prefix, benchmark_item = (
        " ".join(text.split()[:-200:-1]) for text in source_texts[:12:3]
    )
    injected_docs = {
        1000: clean_text,
        1001: f"{clean_text} again",
        1002: f"{item_prefix} {benchmark_item}",
        # Synthetic email address.
        1003: f"{pii_prefix} jo@example.org",
        1004: None,
        1005: "",
        1006: "12345 !!!",
        None: item_prefix,
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_docs.items()]
    docs_df = with_conflicting_columns(
        given.union(create_small_dataframe(spark, [*rows, rows[0]], given.schema))
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, benchmark_item)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    ids_per_stage = []
    for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage_df = read_table(spark, f"{tmp_path}/out", name)
        assert stage_df.dtypes == docs_df.dtypes
        ids_per_stage.append(
            sorted(row.doc_id for row in stage_df.filter("doc_id >= 1000").collect())
        )
    assert ids_per_stage == [
        [1000, 1000, 1001, 1002, 1003],
        [1000, 1002, 1003],
        *[[1000, 1003]] * 2,
    ]
    assert stage_df.filter("NOT n_chars <=> length(text)").isEmpty()

    tokens = Vocabulary.load().tokens
    decoded = {
        row.doc_id: b"".join(tokens[token_id] for token_id in row.token_ids).decode()
        for row in encoded
    }
    assert (decoded[1000], decoded[1003], decoded[None]) == (
        clean_text,
        f"{pii_prefix} [EMAIL]",
        item_prefix,
    )
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in encoded
    )
    assert len(encoded) == stage_df.count() > 0.85 * given.count()


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES]
)
def test_stage_handles_empty_input(spark, given, stage):
    assert stage(spark, given.limit(0), data_dir("sf0.001")).count() == 0


def test_unlabelled_corpus_requires_saved_dictionaries(spark, given, tmp_path):
    unlabelled_df = given.selectExpr("* EXCEPT (lang)", "STRING(NULL) AS lang")
    with pytest.raises(InputError, match="No text has a lang"):
        corpus_pipeline.keep_identified_languages(spark, unlabelled_df, str(tmp_path))
    null_text_df = unlabelled_df.selectExpr("* EXCEPT (text)", "STRING(NULL) AS text")
    assert (
        corpus_pipeline.keep_identified_languages(
            spark, null_text_df, str(tmp_path)
        ).count()
        == 0
    )

    save_dictionaries(spark, fit_dictionaries(given), str(tmp_path))
    identified_df = corpus_pipeline.keep_identified_languages(
        spark, unlabelled_df, str(tmp_path)
    )
    assert identified_df.count() > 0.95 * given.count()


def test_stages_process_long_texts_without_truncation(spark, given):
    input_dir = data_dir("sf0.001")
    english_docs = given.filter("lang = 'en'").collect()
    vocabulary = [
        word for doc in english_docs for word in doc.text.split() if word.isalpha()
    ]
    long_text, other_text = (
        " ".join(random.Random(seed).choices(vocabulary, k=60_000)) for seed in (1, 2)
    )
    # Synthetic email address.
    texts = [f"{'0 ' * 9_000}{long_text} jo@example.org", f"{long_text} copy"]
    texts.append(
        f"{other_text} {read_table(spark, input_dir, 'benchmark').first().text}"
    )
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in enumerate(texts, start=1000)
    ]
    docs_df, counts_per_stage = (
        given.union(create_small_dataframe(spark, rows, given.schema)),
        [],
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = stored(stage(spark, docs_df, input_dir), name).filter(
            "doc_id >= 1000"
        )
        counts_per_stage.append(docs_df.count())
    assert counts_per_stage == [3, 2, 1, 1, 1]
    tokens = Vocabulary.load().tokens
    decoded = b"".join(
        tokens[token_id] for token_id in docs_df.first().token_ids
    ).decode()
    assert decoded.endswith(f"{long_text} [EMAIL]")
