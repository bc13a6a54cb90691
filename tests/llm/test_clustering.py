"""Test that k-means with distance-bound pruning matches brute-force k-means."""

import hashlib
import math

import numpy as np
import pytest

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    get_query_plan,
)
from tests.llm.samples import with_conflicting_columns
from upliftspark.errors import ModelError
from upliftspark.llm import queries, queries_sql
from upliftspark.llm.clustering import (
    ClusteringSettings,
    ShallotSearch,
    assign_vectors,
    cluster_vectors,
)
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.tables import read_table, stored


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_embeddings_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return with_conflicting_columns(df).selectExpr(
        "*", "'mine' AS cluster", "0 AS vector"
    )


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def update_centroids(
    points: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    new_centroids = centroids.copy()
    for cluster in set(labels.tolist()):
        new_centroids[cluster] = (
            points[labels == cluster].sum(axis=0) // (labels == cluster).sum()
        )
    return new_centroids


def brute_force_kmeans(
    rows, settings: ClusteringSettings
) -> tuple[list[tuple], np.ndarray]:
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector and len(vector) == settings.dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        (sha256(f"2:{'' if vec_id is None else vec_id}"), vector)
        for vec_id, vector in quantized
    )
    centroids = np.array([vector for _, vector in shuffled[: settings.clusters]])
    points = np.array([vector for _, vector in quantized])
    for _ in range(settings.rounds):
        centroids = update_centroids(
            points, pairwise_squared_distances(points, centroids).argmin(1), centroids
        )
    distances = pairwise_squared_distances(points, centroids)
    members = zip(
        quantized, distances.argmin(1).tolist(), distances.min(1).tolist(), strict=True
    )
    return [
        (vec_id, cluster, distance) for (vec_id, _), cluster, distance in members
    ], centroids


def test_clusters_match_brute_force_and_sql_on_sample_data(spark):
    sf_dir = data_dir("sf0.1")
    rows = (
        read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    members, centroids = brute_force_kmeans(rows, ClusteringSettings())
    inertias = [sum(d for _, c, d in members if c == cluster) for cluster in range(40)]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids.tolist()]
    result_df = queries.embedding_clusters(spark, sf_dir)
    assert_same_rows(
        result_df,
        [
            (vec_id, c, d, inertias[c], sum(inertias), digests[c])
            for vec_id, c, d in members
        ],
    )
    assert_matches_sql(result_df, sf_dir, queries_sql.EMBEDDING_CLUSTERS)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,"
        "cluster_inertia:bigint,inertia:bigint,centroid_sha256:string>"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("clusters", "rounds"), [(1, 1), (12, 3), (500, 0)])
def test_handles_ties_duplicates_and_invalid_vectors(spark, clusters, rounds):
    grid = np.random.default_rng(1).integers(-3, 3, (200, 2)) / 256
    rows = [*enumerate(grid.tolist()), *[(7, [0.0, -0.001])] * 100, (None, [9.0, 5e5])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.5] * 100_000,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows += enumerate(invalid_vectors, start=900)
    settings = ClusteringSettings(clusters, rounds, dimensions=2)
    members, centroids = brute_force_kmeans(rows, settings)
    result = cluster_vectors(make_embeddings_df(spark, rows), settings)
    assert_same_rows(result.members, members)
    assert_same_rows(
        result.clusters.select("cluster", "centroid"), enumerate(centroids.tolist())
    )


def test_empty_input_returns_no_clusters_and_out_of_range_values_raise(spark):
    settings = ClusteringSettings(rounds=1)
    for rows in ([], [(1, None)]):
        members_df, clusters_df = cluster_vectors(
            make_embeddings_df(spark, rows), settings
        )
        assert members_df.count() == clusters_df.count() == 0
    with pytest.raises(Exception, match="scale the vectors down"):
        cluster_vectors(make_embeddings_df(spark, [(1, [1e30] * 64)]))


def test_distances_are_exact_for_extreme_outliers(spark):
    rows = [
        (vec_id, [value] + [0.0] * 63)
        for vec_id, value in enumerate([4e6, -4e6, 0.5, -0.5])
    ]
    settings = ClusteringSettings(clusters=2, rounds=1)
    result = cluster_vectors(make_embeddings_df(spark, rows), settings)
    assert_same_rows(result.members, brute_force_kmeans(rows, settings)[0])


def test_stops_early_on_convergence(spark, monkeypatch):
    stored_names = []

    def spy_stored(df, name):
        stored_names.append(name)
        return stored(df, name)

    monkeypatch.setattr("upliftspark.llm.clustering.stored", spy_stored)
    rows = [(vec_id, [vec_id % 2 * 9 + vec_id / 100]) for vec_id in range(40)]
    settings = ClusteringSettings(clusters=2, rounds=50, dimensions=1)
    result = cluster_vectors(make_embeddings_df(spark, rows), settings)
    assert_same_rows(result.members, brute_force_kmeans(rows, settings)[0])
    assert stored_names.count("bounded_vectors") <= 4


def test_assigns_new_vectors_to_nearest_existing_centroid(spark):
    settings = ClusteringSettings(dimensions=2)
    grid = np.random.default_rng(5).integers(-3, 3, (200, 2))
    clusters_df = create_small_dataframe(
        spark, enumerate(grid[:9].tolist()), "cluster int, centroid array<int>"
    )
    distances = pairwise_squared_distances(grid, grid[:9])
    expected = [*zip(range(200), distances.argmin(1), distances.min(1), strict=True)]

    rows = [*enumerate((grid / 256).tolist()), (900, None), (901, [math.nan, 0.0])]
    members_df = assign_vectors(
        make_embeddings_df(spark, rows * 2), clusters_df, settings
    )
    assert_same_rows(members_df, expected * 2)
    assert "hashpartitioning" not in get_query_plan(members_df)
    assert (
        assign_vectors(make_embeddings_df(spark, []), clusters_df, settings).count()
        == 0
    )

    wrong_dims_df = clusters_df.selectExpr("cluster", "array(1, 2, 3) AS centroid")
    for invalid_df in (
        clusters_df.limit(0),
        clusters_df.filter("cluster != 3"),
        wrong_dims_df,
    ):
        with pytest.raises(ModelError, match="of 2 dimensions"):
            assign_vectors(make_embeddings_df(spark, rows), invalid_df, settings)


@pytest.mark.parametrize("spread", [2, 5, 300, 2**26])
@pytest.mark.parametrize("dimensions", [1, 3, 16])
def test_bounds_hold_and_assignments_match_brute_force_in_every_iteration(
    spread, dimensions
):
    points = np.random.default_rng(spread).integers(
        -spread, spread, (1_500, dimensions)
    )
    search = ShallotSearch(points[:25])
    bounds = search.start(points)
    for _ in range(12):
        distances = pairwise_squared_distances(points, search.centroids)
        nearest, second_nearest = np.sort(distances, axis=1).T[:2]
        assert (bounds.cluster == distances.argmin(axis=1)).all()
        assert (bounds.upper**2 >= nearest).all() and (
            bounds.lower**2 <= second_nearest
        ).all()
        search = ShallotSearch(
            update_centroids(points, bounds.cluster, search.centroids), search.centroids
        )
        bounds = search.update(points, bounds)


def test_bounds_prune_distance_computations_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(3)
    distance_counts = []
    centres = rng.integers(-250, 250, (40, 8))
    points = centres[np.arange(4_000) % 40] + rng.integers(-30, 30, (4_000, 8))
    original_distances = ShallotSearch.distances

    def spy_distances(
        search: ShallotSearch, batch: np.ndarray, clusters: np.ndarray
    ) -> np.ndarray:
        distance_counts.append(len(batch))
        return original_distances(search, batch, clusters)

    monkeypatch.setattr(ShallotSearch, "distances", spy_distances)
    bounds = ShallotSearch(points[:40]).start(points)
    distance_counts.clear()
    ShallotSearch(
        update_centroids(points, bounds.cluster, points[:40]), points[:40]
    ).update(points, bounds)
    assert sum(distance_counts) < len(points)

    distance_counts.clear()
    noisy_points = points + rng.integers(-90, 90, points.shape)
    ShallotSearch(points[:40]).update(
        noisy_points, bounds._replace(upper=bounds.upper + 999, lower=0)
    )
    assert len(points) < sum(distance_counts) < 0.5 * 40 * len(points)
