"""Tests that benchmark item detection matches a brute-force sliding-window scan."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows, data_dir, get_query_plan
from tests.llm.samples import make_docs_df, make_text, with_conflicting_columns, words
from upliftspark.llm import decontamination, queries
from upliftspark.llm.decontamination import (
    DecontaminationSettings,
    HammingIndex,
    drop_contaminated,
    find_benchmark_items,
)
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.tables import read_table

BENCHMARK_ITEMS = {
    1: make_text(60, "first"),
    2: make_text(14, "second"),
    3: make_text(60, "third"),
    4: make_text(5, "tiny"),
}


def make_benchmark_df(spark, records):
    return create_small_dataframe(spark, records, "item_id bigint, text string")


def to_uint64_pairs(fingerprints: list[int]) -> np.ndarray:
    return np.array([divmod(value, 2**64) for value in fingerprints], np.uint64)


def brute_force_similarity(text: str, item: str) -> float:
    """Return the highest similarity over all windows, or 0 if none reaches the threshold."""

    def get_shingles(source: str) -> list[tuple[str, ...]]:
        tokens = re.findall(r"[^\W_]+", source.casefold())
        return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]

    def get_weights(shingles: list[tuple[str, ...]]) -> Counter:
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in Counter(shingles).items()
            }
        )

    item_shingles = get_shingles(item)
    text_shingles = get_shingles(text)
    max_similarity = 0.0
    for start in range(max(len(text_shingles) - len(item_shingles), 0) + 1):
        window = text_shingles[start : start + len(item_shingles)]
        window_weights = get_weights(window)
        item_weights = get_weights(item_shingles)
        similarity = (window_weights & item_weights).total() / max(
            window_weights.total(), item_weights.total()
        )
        if similarity >= 0.8:
            max_similarity = max(max_similarity, similarity)
    return max_similarity


@pytest.mark.parametrize("radius", [0, 3, 15, 44])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed_fingerprints = [rng.getrandbits(128) for _ in range(100)]
    query_fingerprints = [
        value ^ sum(1 << bit for bit in rng.sample(range(128), radius + extra_bits))
        for value in indexed_fingerprints
        for extra_bits in (0, 0, 1)
    ]
    index = HammingIndex(
        to_uint64_pairs(indexed_fingerprints), np.arange(100) % 2, radius
    )
    expected = [
        ((query ^ value).bit_count(), query_idx, entry_idx)
        for query_idx, query in enumerate(query_fingerprints)
        for entry_idx, value in enumerate(indexed_fingerprints)
        if (query ^ value).bit_count() <= radius and query_idx % 2 == entry_idx % 2
    ]
    assert index.search(
        to_uint64_pairs(query_fingerprints), np.arange(300) % 2
    ) == sorted(expected)


@pytest.mark.parametrize("bytes_per_index", [2**20, 300])
def test_matches_brute_force_on_edited_and_truncated_items(spark, bytes_per_index):
    rng, texts = random.Random(4), []
    for seed in range(40):
        item_words = BENCHMARK_ITEMS[1 + seed % 3].split()[rng.choice([0, 0, 2, 9]) :]
        for i in rng.sample(range(len(item_words)), rng.choice([0, 1, 1, 2, 3])):
            item_words[i] = "edit"
        padding = [words(rng.choice([0, 20]), (seed, side)) for side in "ab"]
        texts.append(" ".join([*padding[0], *item_words, *padding[1]]))
    expected = [
        (
            doc_id,
            [
                (item_id, score)
                for item_id in BENCHMARK_ITEMS
                if (score := brute_force_similarity(text, BENCHMARK_ITEMS[item_id]))
            ],
        )
        for doc_id, text in enumerate(texts)
    ]
    assert 5 < sum(bool(matches) and matches[0][1] < 1 for _, matches in expected) < 35

    settings = DecontaminationSettings(bytes_per_index=bytes_per_index)
    docs_df = make_docs_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    assert_same_rows(
        find_benchmark_items(docs_df, benchmark_df, settings).drop("text"), expected
    )


def test_items_just_above_threshold_are_within_radius(spark):
    # Synthetic items with a common prefix. Each document quotes one item with one word changed.
    items = {key: words(10, "opening") + words(20 + key % 5, key) for key in range(100)}
    texts = {
        key: " ".join([*words(key % 3, "before"), *item[:15], "other", *item[16:]])
        for key, item in items.items()
    }
    items = {key: " ".join(item) for key, item in items.items()}
    expected = [
        (key, [(key, brute_force_similarity(texts[key], items[key]))]) for key in items
    ]
    assert all(0.8 <= matches[0][1] < 0.85 for _, matches in expected)

    docs_df = make_docs_df(spark, texts.items())
    benchmark_df = make_benchmark_df(spark, items.items())
    assert_same_rows(find_benchmark_items(docs_df, benchmark_df).drop("text"), expected)


def test_matches_come_only_from_hamming_search_candidates(spark, monkeypatch):
    docs_df = make_docs_df(spark, BENCHMARK_ITEMS.items())
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    assert drop_contaminated(docs_df, benchmark_df).count() == 0
    stub_index_cls = type("Blind", (HammingIndex,), {"search": lambda *_: []})
    monkeypatch.setattr(decontamination, "HammingIndex", stub_index_cls)
    assert drop_contaminated(docs_df, benchmark_df).count() == len(BENCHMARK_ITEMS)


def test_radius_is_derived_from_threshold_and_recall():
    radii = [
        DecontaminationSettings(5, *target).radius for target in ((1, 0.5), (0.8, 0.5))
    ]
    assert [*radii, DecontaminationSettings().radius] == [0, 26, 44]


def test_sharded_benchmark_scans_documents_once(spark, monkeypatch):
    original_stored = decontamination.stored
    plans = []

    def record_plan(df, name: str):
        plans.append(get_query_plan(df))
        return original_stored(df, name)

    monkeypatch.setattr(decontamination, "stored", record_plan)
    docs_df = make_docs_df(
        spark, [*BENCHMARK_ITEMS.items(), (9, make_text(500, "clean"))]
    )
    settings = DecontaminationSettings(bytes_per_index=100)
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS.items()), settings
    )
    assert [row.doc_id for row in clean_df.collect()] == [9]
    benchmark_udf_node, *document_udf_nodes = re.findall(
        "ArrowEvalPython", "".join([*plans, get_query_plan(clean_df)])
    )
    assert len(document_udf_nodes) == 1


def test_query_counts_items_and_breaks_ties_by_lowest_id(spark, tmp_path):
    edited = BENCHMARK_ITEMS[1].replace(BENCHMARK_ITEMS[1].split()[30], "edit")
    rows = [
        (1, f"{BENCHMARK_ITEMS[3]} {edited} {BENCHMARK_ITEMS[2]}"),
        (2, edited),
        (3, make_text(80, "clean")),
    ]
    make_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark_df(spark, BENCHMARK_ITEMS.items()).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    edited_similarity = brute_force_similarity(edited, BENCHMARK_ITEMS[1])
    assert_same_rows(
        queries.benchmark_contamination(spark, str(tmp_path)),
        [
            (1, True, 3, 2, 1.0),
            (2, True, 1, 1, edited_similarity),
            (3, False, 0, None, 0.0),
        ],
    )


@pytest.mark.parametrize("bytes_per_index", [2**20, 800])
def test_handles_edge_cases_in_documents_and_benchmark(spark, bytes_per_index):
    settings = DecontaminationSettings(bytes_per_index=bytes_per_index)
    filler = make_text(min(100_000, bytes_per_index), "long")
    first_half = BENCHMARK_ITEMS[1].split()[:30]
    second_half = BENCHMARK_ITEMS[1].split()[30:]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, " ".join(first_half)),
        (5, " ".join(second_half)),
    ]
    contaminated_rows = [
        (6, f"{filler} {BENCHMARK_ITEMS[2].upper().replace(' ', ',\n')}"),
        (None, BENCHMARK_ITEMS[4]),
        *[(7, BENCHMARK_ITEMS[1])] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, clean_rows + contaminated_rows)
    )
    docs_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    edge_case_items = [
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (8, None),
        (9, ""),
        (10, "too short"),
    ]
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(spark, [*BENCHMARK_ITEMS.items(), *edge_case_items])
    )

    clean_df = drop_contaminated(docs_df, benchmark_df, settings)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)
    matched_df = find_benchmark_items(docs_df, benchmark_df, settings).filter(
        "size(matches) > 0"
    )
    assert_same_rows(
        matched_df.select("doc_id", "matches.item_id"),
        [(6, [None, 2]), (None, [4]), (7, [1]), (7, [1])],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_flags_exactly_the_sample_documents_containing_an_item(spark):
    input_dir = data_dir("sf0.01")
    items = [
        row.text.casefold()
        for row in read_table(spark, input_dir, "benchmark").collect()
    ]
    expected = [
        (doc.doc_id, any(item in doc.text.casefold() for item in items))
        for doc in read_table(spark, input_dir, "documents").collect()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.benchmark_contamination(spark, input_dir)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)
