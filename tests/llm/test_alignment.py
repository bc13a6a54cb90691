"""Test that fragment-based alignment matches running both tokenizers on the full text."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache, reduce
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tests.comparison import assert_same_rows, data_dir, get_query_plan
from tests.llm.samples import make_docs_df, make_text, with_conflicting_columns
from upliftspark.errors import ModelError
from upliftspark.llm import queries
from upliftspark.llm.alignment.encoding import PairEncoder, TokenizerPair
from upliftspark.llm.alignment.fragments import (
    AlignmentSettings,
    Fragment,
    align_tokens,
    alignment_groups,
    side_offsets,
)
from upliftspark.llm.alignment.links import (
    count_links,
    count_linked_pairs,
    score_links,
    with_links,
)
from upliftspark.llm.words import build_unicode_table
from upliftspark.sources.tables import read_table, stored

TOKENIZER_PAIR = TokenizerPair.load()
A = tokenizers.Tokenizer.from_str(TOKENIZER_PAIR.byte_level)
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_proto=TOKENIZER_PAIR.pieces)


@cache
def piece_bytes(token: int) -> bytes:
    piece = B.id_to_piece(token)
    return (
        bytes.fromhex(piece[3:5])
        if B.is_byte(token)
        else piece.replace("▁", " ").encode()
    )


def groups_by_brute_force(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text or b"".join(map(piece_bytes, B.encode(text))) != f" {text}".encode():
        return []
    a, b = A.encode(f" {text}", add_special_tokens=False), B.encode(text)
    a_ends = {end: i for i, end in enumerate(accumulate(map(len, a.tokens), initial=0))}
    b_sizes = (len(piece_bytes(token)) for token in b)
    b_ends = {end: i for i, end in enumerate(accumulate(b_sizes, initial=0))}
    a, spans = a.ids, pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [(a[a_ends[s] : a_ends[e]], b[b_ends[s] : b_ends[e]]) for s, e in spans]


def brute_force_scores(rows) -> list[tuple]:
    doc_groups = [groups_by_brute_force(text) for _, text in rows]
    doc_links = [
        Counter(pair for a, b in groups for pair in product(a, b))
        for groups in doc_groups
    ]
    doc_freqs = Counter(pair for links in doc_links for pair in links)
    max_freqs = defaultdict(int)
    for (a, _), freq in doc_freqs.items():
        max_freqs[a] = max(max_freqs[a], freq)
    expected = []
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links, strict=True):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(
            n for pair, n in links.items() if doc_freqs[pair] == max_freqs[pair[0]]
        )
        count_sum = sum(n * doc_freqs[pair] for pair, n in links.items())
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                links.total(),
                n_best,
                count_sum,
                digest,
            )
        )
    return expected


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(6)
    parts = [*"''     \n\r\tsltre1!;é🩺中\x00\x1c\x85\xa0\u2003\u3000\ufeff�"]
    parts += [
        "'ll",
        "the",
        "1234567",
        " " * 9,
        "a" * 12,
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]
    return [*texts, f"{texts[0]} a▁b {texts[1]}", "▁", " ", "a ", "=" * 900]


@pytest.mark.parametrize(
    "sizes", [(4_096, 8, 16), (5, 999, 2), (4, 4, 3), (3, 1, 16), (1, 1, 40)]
)
def test_groups_are_independent_of_fragment_size_and_merge_tree(spark, sizes):
    texts = make_edge_case_texts(400)
    settings = AlignmentSettings(*sizes)
    aligned_df = align_tokens(
        make_docs_df(spark, enumerate(texts)), TOKENIZER_PAIR, settings
    )
    expected = enumerate(map(groups_by_brute_force, texts))
    assert_same_rows(aligned_df.select("doc_id", alignment_groups()), expected)


def test_pair_encoder_matches_reference_for_unicode_at_word_boundaries():
    characters = build_unicode_table()[:0x3100].replace("▁", "")
    text = "".join(f"{char}{char}  b{char}'s 1{char}1 {char}.. " for char in characters)
    assert TOKENIZER_PAIR.merges_follow_ids
    ((a, b),) = PairEncoder(TOKENIZER_PAIR).encode([f" {text}".encode()])
    assert a.ids.tolist() == A.encode(f" {text}", add_special_tokens=False).ids
    assert b.ids.tolist() == B.encode(text)


def test_fragments_form_a_monoid():
    rng = random.Random(1)
    passages = [f" {text}".encode() for text in make_edge_case_texts(200)[:200]]
    for passage, (a, b) in zip(
        passages, PairEncoder(TOKENIZER_PAIR).encode(passages), strict=True
    ):
        boundaries = sorted(rng.choices(range(len(passage) + 1), k=4))
        x, y, z = (Fragment.of_range(a, b, *span) for span in pairwise(boundaries))
        expected = Fragment.of_range(a, b, boundaries[0], boundaries[-1])
        padded = reduce(Fragment.then, [Fragment(), expected, Fragment()])
        for composed in (x.then(y).then(z), x.then(y.then(z)), padded):
            assert composed.to_row() == expected.to_row()


def test_token_alignment_matches_brute_force_on_sample_data(spark):
    sf_dir = data_dir("sf0.01")
    rows = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    result_df = queries.token_alignment(spark, sf_dir)
    assert_same_rows(result_df, brute_force_scores(rows))
    bigint_cols = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    assert result_df.dtypes == [
        *((name, "bigint") for name in bigint_cols),
        ("groups_sha256", "string"),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_scores_are_independent_of_broadcast_limit(spark):
    long_text = make_text(30_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (3, long_text),
        (3, long_text),
        (3, "short"),
        (3, "short"),
    ]
    rows += [
        (4, "ab" * 150_000),
        (5, f"{long_text} ▁"),
        *enumerate(make_edge_case_texts(50), start=9),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows)).selectExpr(
        "*", "1 AS n_a", "2 AS alignment"
    )
    aligned_df = align_tokens(
        docs,
        TOKENIZER_PAIR,
        AlignmentSettings(fan_in=3),
        ["doc_id", "n_a", "alignment"],
    )
    assert get_query_plan(aligned_df).count("partial_collect_list") == 3

    linked_df = stored(with_links(aligned_df), "linked")
    expected = brute_force_scores(rows)
    for limit in (10**6, 300, 0):
        scored_df = score_links(linked_df, max_broadcast_pairs=limit)
        assert_same_rows(scored_df, [row[:-1] for row in expected])
    unmatched_df = score_links(linked_df, count_links(linked_df.limit(0)))
    assert_same_rows(unmatched_df, [(*row[:-3], 0, 0) for row in expected])


def test_handles_invalid_utf8_and_empty_input(spark, tmp_path):
    invalid_df = spark.sql("SELECT 1L AS doc_id, STRING(X'6120FF62') AS text")
    for name, docs, expected in (
        ("a", invalid_df, [(1, *[0] * 6, "")]),
        ("b", invalid_df.limit(0), []),
    ):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert_same_rows(queries.token_alignment(spark, f"{tmp_path}/{name}"), expected)


def test_counts_links_in_large_group_without_materializing_them():
    tokens = np.array([1, ~7, *[1] * 300_000, 2, *[~7] * 200_000, 3, ~8], np.int32)
    pairs, link_counts = count_linked_pairs(tokens, side_offsets(tokens))
    assert [divmod(pair, 2**32) for pair in pairs.tolist()] == [(1, 7), (2, 7), (3, 8)]
    assert link_counts.tolist() == [300_000 * 200_000 + 1, 200_000, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ModelError, match="not a byte-level tokenizer"):
        TokenizerPair.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
