"""Tests that the MinHash join finds the same links as a brute-force pairwise comparison."""

import random
import re

import pytest

from tests.comparison import assert_same_rows, data_dir, get_query_plan
from tests.llm.samples import (
    brute_force_components,
    make_docs_df,
    make_text,
    with_conflicting_columns,
    words,
)
from upliftspark.llm import linking, queries
from upliftspark.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    find_jaccard_clusters,
)
from upliftspark.llm.linking import BlockSize
from upliftspark.sources.tables import read_table


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = re.findall(r"[^\W_]+", (text or "").casefold())
        if not tokens:
            return set() if text is None else {text}
        return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}

    def is_near_duplicate(first: set, second: set) -> bool:
        overlap = len(first & second)
        return overlap > 0 and 5 * overlap >= 4 * (len(first) + len(second) - overlap)

    return brute_force_components(
        {doc_id: get_shingles(text) for doc_id, text in texts.items()},
        is_near_duplicate,
    )


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> list[str]:
    edited = list(original)
    for i in random.Random(seed).sample(range(len(original)), num_edits):
        edited[i] = f"edit{seed}"
    return edited


def test_matches_brute_force_on_sample_documents(spark):
    docs_df = read_table(spark, data_dir("sf0.001"), "documents").select(
        "doc_id", "text"
    )
    expected = brute_force_clusters(dict(docs_df.collect()))
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicates(spark, data_dir("sf0.001")), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_multi_block_cluster_transitive_chain_and_edge_cases(spark):
    dense_cluster = [
        apply_random_edits(words(120, "group"), 1 + seed % 3, seed)
        for seed in range(60)
    ]
    chain = [words(200, "chain")[start : start + 104] for start in range(0, 90, 9)]
    at_threshold = [words(24, "edge")[:size] for size in (24, 20, 19)]
    long_doc = words(60_000, "long")
    texts = [
        " ".join(tokens)
        for tokens in [
            *dense_cluster,
            *chain,
            *at_threshold,
            long_doc,
            apply_random_edits(long_doc, 900, 1),
        ]
    ]
    texts += [texts[0]] * 250 + [
        " ".join(long_doc[:30_000] + words(30_000, "other half"))
    ]
    texts += [None, None, "", "", "?!", "...", "two words", "Two, WORDS", "two other"]
    texts_by_id = dict(
        zip(random.Random(2).sample(range(-200, 900), len(texts)), texts, strict=True)
    )

    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*texts_by_id.items(), *list(texts_by_id.items())[:5]])
    )
    clusters_df = find_jaccard_clusters(
        docs_df, JaccardSettings(block=BlockSize(items=10))
    )
    assert_same_rows(clusters_df, brute_force_clusters(texts_by_id))


def test_deduplication_keeps_one_row_per_cluster_and_null_id_rows(spark):
    text = make_text(50, 1)
    other_text = make_text(50, 2)
    rows = [
        (3, text),
        (3, text),
        (3, None),
        (4, text.upper()),
        (None, text),
        (5, other_text),
        (6, None),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(3, text), (None, text), (5, other_text), (6, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_texts_are_semi_joined_with_candidates_before_shuffle(spark, monkeypatch):
    original_stored, plans = linking.stored, {}

    def record_plan(df, name: str):
        plans[name] = get_query_plan(df)
        return original_stored(df, name)

    monkeypatch.setattr(linking, "stored", record_plan)
    queries.near_duplicates(spark, data_dir("sf0.001"))
    plan_above_scan = re.split(r"FileScan parquet \[doc_id#\d+L,text", plans["links"])[
        0
    ]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )


def test_handles_empty_input(spark):
    assert find_jaccard_clusters(make_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)]
)
def test_banding_uses_fewest_bands_that_meet_target_recall(threshold, recall):
    bands, rows_per_band = JaccardSettings(threshold=threshold, recall=recall).banding()
    band_miss_prob = 1 - threshold**rows_per_band
    assert bands * rows_per_band <= 256
    assert 1 - band_miss_prob ** (bands - 1) < recall <= 1 - band_miss_prob**bands
