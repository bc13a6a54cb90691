"""Test that chunked BPE encoding matches single-pass encoding and decodes to the original text."""

import hashlib
import random

import pytest
import tiktoken

from tests.comparison import assert_same_rows, data_dir
from tests.llm.samples import make_docs_df, make_text, with_conflicting_columns
from upliftspark.errors import ModelError
from upliftspark.llm import bpe, queries
from upliftspark.llm.words import build_unicode_table
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.tables import read_table

# Digits are grouped in threes, so overlapping scans of a long number may never resynchronize.
THREE_DIGIT_SPLIT_PATTERN = r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def make_reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "whole", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(6)
    parts = [*"'''  \n\tsltre1!é🩺中\x00\x1c\x85\xa0\ufeff"]
    parts += ["'ll", "'re", "the", "1234567", " " * 9, "a" * 12]
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize(
    ("pattern", "chars", "overlap"),
    [
        (bpe.SPLIT_PATTERN, 16, 16),
        (bpe.SPLIT_PATTERN, 7, 5),
        (bpe.SPLIT_PATTERN, 3, 1),
        (THREE_DIGIT_SPLIT_PATTERN, 11, 8),
    ],
)
@pytest.mark.parametrize("chunks_per_task", [1, 1_000])
def test_token_ids_are_independent_of_chunking(
    spark, pattern, chars, overlap, chunks_per_task
):
    vocabulary = bpe.Vocabulary.load(pattern=pattern)
    texts = make_edge_case_texts(1500)
    docs = make_docs_df(spark, enumerate(texts))
    encoded_df = bpe.encode_documents(
        docs, vocabulary, bpe.ChunkingSettings(chars, overlap, chunks_per_task)
    )
    assert_same_rows(
        encoded_df, enumerate(map(make_reference_encoder(vocabulary), texts))
    )


def test_edge_case_rows_round_trip(spark):
    vocabulary = bpe.Vocabulary.load()
    long_text = make_text(40_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (3, long_text),
        (3, long_text),
        (3, "<|endoftext|>"),
    ]
    rows += [(4, "x" * 150_000), (5, "'s".join(build_unicode_table()[:0x20000]))]
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    encode = make_reference_encoder(vocabulary)
    assert_same_rows(
        bpe.encode_documents(
            docs, vocabulary, keep=["doc_id", "kept"], round_trip=True
        ),
        [
            (doc_id, "mine", encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert bpe.encode_documents(make_docs_df(spark, []), vocabulary).count() == 0


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark):
    vocabulary = bpe.Vocabulary.load()
    lead_byte_id = vocabulary.tokens.index(b"\xc3")
    id_lists = [None, [lead_byte_id], [], [0, None], [-1], [len(vocabulary.tokens)]]
    df = create_small_dataframe(
        spark, enumerate(id_lists), "n int, ids array<int>"
    ).coalesce(1)
    assert_same_rows(
        df.select("n", bpe.decode("ids", vocabulary)),
        enumerate([None, b"\xc3", b"", None, None, None]),
    )


def test_rank_file_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ModelError, match="lacks a token"):
        bpe.Vocabulary.load(str(tmp_path / "ranks"))


def test_sample_data_exercises_chunk_stitching_with_default_settings(
    spark, monkeypatch
):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    vocabulary = bpe.Vocabulary.load()
    no_stitch_encoder = type("LosingSeams", (bpe._Encoder,), {"_seam": lambda *_: []})
    monkeypatch.setattr(bpe, "_Encoder", no_stitch_encoder)
    encoded_df = bpe.encode_documents(docs, vocabulary, keep=["text"], round_trip=True)
    assert encoded_df.filter("decoded != BINARY(text)").count() > docs.count() / 3


def test_round_trip_digests_match_reference_on_sample_data(spark):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_reference_encoder(bpe.Vocabulary.load())
    sf_dir = data_dir("sf0.001")
    expected = []
    for doc in read_table(spark, sf_dir, "documents").collect():
        ids = encode(doc.text)
        expected.append(
            (doc.doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(doc.text))
        )
    assert_same_rows(queries.token_round_trip(spark, sf_dir), expected)
