"""Test word hashing, array prefix scans, salted joins and connected components."""

import random
from itertools import accumulate, pairwise

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows
from upliftspark.llm import expressions
from upliftspark.llm.components import find_component_roots
from upliftspark.llm.frames import split_by_keys, with_group_aggregates
from upliftspark.llm.words import WordHasher
from upliftspark.runtime import create_small_dataframe

HASHER = WordHasher()


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉ1 .\n_🩺中文", max_size=12), max_size=5))
def test_word_hashes_match_iff_words_match_ignoring_case(texts):
    actual = HASHER.words(texts)
    expected = [regex.findall(r"\p{Han}|[abé1]+", text.lower()) for text in texts]
    assert actual.offsets.tolist() == list(accumulate(map(len, expected), initial=0))
    pairs = set(zip(sum(expected, []), actual.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_word_hashing_is_independent_of_chunk_size(monkeypatch):
    texts = ["one two  three", "", "a-very-long-word and more "]
    expected = HASHER.words(texts)
    monkeypatch.setattr("upliftspark.llm.words.CHARS_AT_ONCE", 3)
    assert [list(field) for field in HASHER.words(texts)] == [
        list(field) for field in expected
    ]


def test_shingles_are_order_sensitive_and_do_not_span_documents():
    shingles = HASHER.shingles(
        ["a b c", "", "STRASSE b", "c b a", "Straße, b!"], 3, True
    )
    forward_hash, short_hash, reversed_hash, short_variant_hash = shingles.hashes
    assert shingles.offsets.tolist() == [0, 1, 1, 2, 3, 4]
    assert forward_hash != reversed_hash and short_hash == short_variant_hash
    assert shingles.weights.tolist() == [3, 8, 3, 8]


def test_prefix_scans_carry_across_block_boundaries(spark):
    arrays = [
        random.Random(size).choices(range(size + 1), k=size)
        for size in (0, 1, 128, 700)
    ]
    result_df = create_small_dataframe(spark, zip(arrays), "v array<int>").selectExpr(
        expressions.prefix_sums("v"), expressions.prefix_maxima("v")
    )
    expected = [
        ([*accumulate(v, initial=0)], [*accumulate(v, max, initial=0)]) for v in arrays
    ]
    assert_same_rows(result_df, expected)


def test_replace_spans_merges_overlaps_and_uses_code_point_offsets(spark):
    cases = [
        ("🩺bcde\ufeffg", [(1, 4), (2, 3), (3, 5)], "🩺_\ufeffg"),
        ("abcd", [(0, 2), (2, 4)], "__"),
        ("abcd", [], "abcd"),
        (None, None, None),
    ]
    df = create_small_dataframe(
        spark, cases, "t string, s array<struct<start: int, end: int>>, want string"
    )
    replaced_df = df.selectExpr(expressions.replace_spans("t", "s", "'_'"))
    assert replaced_df.collect() == df.select("want").collect()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    joined_df = with_group_aggregates(skewed_df, "key", top="max(id)")
    joined_df = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert (joined_df.top == joined_df.key.replace(0, 39_998)).all() and len(
        joined_df
    ) == 40_000
    assert joined_df.task.value_counts().max() < 40_000 / 5


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (999, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 900), 999]
    ]
    assert_same_rows(
        find_component_roots(
            create_small_dataframe(spark, edges, "id long, root long")
        ),
        expected,
    )


def test_undersized_key_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("upliftspark.llm.frames.FILTER_WORDS", 64)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    splits = split_by_keys(df, df.where("key IS NULL OR key < 300"), "key")
    candidates, rejected = (
        {row.key for row in split_df.collect()} for split_df in splits
    )
    assert candidates > set(range(1, 300)) and len(candidates) < 600
    assert (
        None in rejected
        and len(candidates | rejected) == len(candidates) + len(rejected) == 10_000
    )
