"""Tests that binary quantization preserves the links found by exact pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.samples import brute_force_components, with_conflicting_columns
from upliftspark.llm import queries, queries_sql
from upliftspark.llm.embedding_dedup import (
    EmbeddingEncoder,
    EmbeddingSettings,
    find_embedding_components,
)
from upliftspark.llm.linking import BlockSize
from upliftspark.runtime import create_small_dataframe

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_pair_with_cosine(
    cosine: float, rng: np.random.Generator, size: int = 64
) -> list[np.ndarray]:
    first, other = normalize(rng.standard_normal((2, size)))
    return [
        first,
        cosine * first
        + math.sqrt(1 - cosine**2) * normalize(other - other @ first * first),
    ]


def linked(first: list | None, second: list | None) -> bool:
    if not first or not second or len(first) != len(second) or None in first + second:
        return False
    norm_product = math.hypot(*first) * math.hypot(*second)
    return (
        0 < norm_product < math.inf
        and math.sumprod(first, second) / norm_product >= 0.95
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_near_threshold_pairs_skewed_cell_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    vectors = [
        v
        for cosine in [0.9499, 0.9501, 0.97] * 40
        for v in make_pair_with_cosine(cosine, rng)
    ]
    vectors += [vectors[0] + 0.028 * rng.standard_normal(64) for _ in range(70)]
    vectors += [vectors[4] * scale for scale in (1, 1, 1e-100, 1e100, -1)]
    vectors += make_pair_with_cosine(0.96, rng, size=100) + make_pair_with_cosine(
        0.96, rng, size=3
    )
    vectors += make_pair_with_cosine(0.96, rng, size=50_000) + [
        np.ones(1),
        np.full(1, 2.0),
        -np.ones(1),
    ]
    vectors = [vector.tolist() for vector in vectors]
    vectors += [None, [], [0.0] * 64, [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    vectors_by_id = dict(
        zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True)
    )

    rows = [
        *vectors_by_id.items(),
        *list(vectors_by_id.items())[:5],
        (None, vectors[0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    )
    settings = EmbeddingSettings(cell_items=50, block=BlockSize(items=40))
    components_df = find_embedding_components(embeddings_df, settings)
    assert_same_rows(components_df, brute_force_components(vectors_by_id, linked))


def test_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = [
        v.tolist()
        for cosine in [0.9, 0.96, 1.0] * 20
        for v in make_pair_with_cosine(cosine, rng)
    ]
    rows = enumerate([*vectors, vectors[2], None, [0.0] * 64, [math.nan] * 64])
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries_sql.EMBEDDING_DUPLICATES)


def test_default_cells_preserve_recall_just_above_threshold(spark):
    rng = np.random.default_rng(4)
    vectors = np.array(
        [v for _ in range(2_000) for v in make_pair_with_cosine(0.9501, rng)]
    )
    assert fit_encoder(vectors, len(vectors)).cells[64].codebooks
    exact_counts = np.array(
        [(vectors @ vector >= 0.95).sum() - 1 for vector in vectors]
    )
    components_df = find_embedding_components(
        create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    link_counts = np.array([row.n_links for row in sorted(components_df.collect())])
    assert (
        link_counts <= exact_counts
    ).all() and link_counts.sum() >= 0.997 * exact_counts.sum()


def test_handles_empty_input(spark):
    assert (
        find_embedding_components(create_small_dataframe(spark, [], SCHEMA)).count()
        == 0
    )


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.95])
def test_estimate_is_unbiased_over_rotations_and_upper_bound_selects_candidates(cosine):
    pair = np.array(make_pair_with_cosine(cosine, np.random.default_rng(3)))
    estimates, upper_bounds = [], []
    for seed in range(300):
        encoder = EmbeddingEncoder(EmbeddingSettings(seed=seed))
        estimate, error_margin = encoder.estimates(encoder.codes(pair))
        estimates.append(float(estimate[0, 1]))
        upper_bounds.append(estimate[0, 1] + error_margin[0, 1])
    assert np.mean(estimates) == pytest.approx(
        cosine, abs=4 * np.std(estimates) / math.sqrt(300)
    )
    assert np.mean(np.array(upper_bounds) >= 0.95) == pytest.approx(
        float(cosine >= 0.95), abs=0.01
    )


def fit_encoder(vectors: np.ndarray, total_rows: int) -> EmbeddingEncoder:
    return EmbeddingEncoder.fit(
        pa.array(list(vectors[:8_192])), total_rows, EmbeddingSettings()
    )


def assign_cells(encoder: EmbeddingEncoder, vectors: np.ndarray) -> np.ndarray:
    nulls = pa.nulls(len(vectors), pa.string())
    batch = pa.record_batch({"id": nulls, "digest": nulls, "vector": list(vectors)})
    (sketches,) = encoder.sketches([batch])
    return (
        sketches["sketch"].field("cells").flatten().to_numpy().reshape(len(vectors), -1)
    )


def make_clustered_vectors(count: int, num_clusters: int, cosine: float) -> np.ndarray:
    """Generate unit vectors with pairwise similarity of about ``cosine`` within each cluster."""
    rng = np.random.default_rng(5)
    centroids = normalize(rng.standard_normal((num_clusters, 64)))[
        np.arange(count) % num_clusters
    ]
    noise = normalize(rng.standard_normal((count, 64)))
    return normalize(math.sqrt(cosine) * centroids + math.sqrt(1 - cosine) * noise)


def make_neighbours(vectors: np.ndarray, cosine: float) -> np.ndarray:
    noise = np.random.default_rng(6).standard_normal(vectors.shape)
    noise = normalize(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise


@pytest.mark.parametrize("directions", [1, 5])
def test_clustered_vectors_yield_few_candidate_pairs_with_high_recall(directions):
    vectors = make_clustered_vectors(200_000, directions, cosine=0.7)
    encoder = fit_encoder(vectors, len(vectors))
    cells = assign_cells(encoder, vectors)
    assert (np.bincount(cells.ravel()) ** 2).sum() < 0.1 * len(vectors) ** 2
    neighbour_cells = assign_cells(encoder, make_neighbours(vectors[-3_000:], 0.95))
    assert (cells[-3_000:, :, None] == neighbour_cells[:, None]).any(
        axis=(1, 2)
    ).mean() > 0.99


def test_finds_links_among_clustered_vectors(spark):
    vectors = make_clustered_vectors(6_000, 1, cosine=0.7)
    above_threshold = make_neighbours(vectors[:1_000], 0.9501)
    below_threshold = make_neighbours(vectors[-1_000:], 0.9499)
    vectors = np.vstack([vectors, above_threshold, below_threshold])
    exact_counts = np.array(
        [(vectors @ vector >= 0.95).sum() - 1 for vector in vectors]
    )
    components_df = find_embedding_components(
        create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    link_counts = np.array([row.n_links for row in sorted(components_df.collect())])
    assert (
        link_counts <= exact_counts
    ).all() and link_counts.sum() >= 0.99 * exact_counts.sum()


def test_cell_count_scales_with_table_size():
    sample = make_clustered_vectors(2_000, 1, cosine=0)
    coarse_cells, fine_cells = (
        fit_encoder(sample, total_rows).cells[64] for total_rows in (500, 10**8)
    )
    assert (coarse_cells.codebooks, coarse_cells.probes) == ((), 1)
    assert (
        10**8 * fine_cells.probes / math.prod(map(len, fine_cells.codebooks)) <= 800
        and fine_cells.probes < 70
    )
