"""Exact k-means on integer vectors, by the Shallot algorithm (Borgelt, IDA 2020).

Between rounds each vector keeps its centroid, the runner-up, an upper bound on the distance to the
first and a lower bound on the distance to all others. While the bounds stay apart as the centroids
move, no distance is computed. Otherwise the search starts at the closer of the two remembered
centroids and visits that one's neighbours, nearest first. It ends at the edge of a ball that
shrinks whenever a better runner-up is found.

Distances are compared as exact integers and bounds are rounded outwards, so the clusters are those
of comparing every vector with every centroid, on any cluster of machines. Vectors are never
shuffled. A round is one pass that writes a table, and one sum over the vectors that moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from upliftspark.errors import ModelError
from upliftspark.functions.sql import aggregate, literal, project
from upliftspark.runtime import collect_bounded, create_small_dataframe
from upliftspark.sources.tables import stored

# The centroids and the table of their neighbours go to every task, so their size is limited.
MAX_CLUSTERS = 4_096
MAX_CENTROID_VALUES = 1 << 22

# Integer vectors up to this long have components of 32 bits and squared distances of 64.
MAX_NORM = 1 << 30

VALUES_PER_BATCH = 1 << 16
NO_CLUSTER = -1
MAX_DISTANCE = np.iinfo(np.int64).max

BOUNDED_VECTORS_SCHEMA = """id long, vector array<int>, earlier int,
    cluster int, second int, upper long, lower long"""
MEMBERS_SCHEMA = "id long, cluster int, distance long"


@dataclass(frozen=True)
class ClusteringSettings:
    """A component ``x`` becomes the integer ``floor(scale * x)``.

    The centroids start as the vectors whose texts ``seed:id`` have the smallest SHA-256.
    """

    clusters: int = 40
    rounds: int = 5
    dimensions: int = 64
    scale: int = 256
    seed: int = 2

    def __post_init__(self) -> None:
        values = self.clusters * self.dimensions
        fits = 0 < self.clusters <= MAX_CLUSTERS and 0 < values <= MAX_CENTROID_VALUES
        if not fits or self.rounds < 0 or self.scale <= 0:
            raise ValueError(f"Out of range: {self}")


class ClusteringResult(NamedTuple):
    """``members`` has each vector's id, its ``cluster`` and its squared ``distance``.

    ``clusters`` has each ``cluster`` with its ``centroid``, its ``size`` and ``cluster_inertia``,
    which is the sum of its distances, and the ``inertia`` of all clusters together.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    embeddings: DataFrame,
    settings: ClusteringSettings = ClusteringSettings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> ClusteringResult:
    """Move each centroid to the floored mean of its vectors, ``rounds`` times, and assign them.

    A tie goes to the centroid with the smaller number, and a centroid without vectors stays. With
    fewer vectors than ``clusters`` there are as many centroids as vectors, so an empty table has
    none. Vectors that are null, have another length than ``dimensions``, however long, or hold a
    null or non-finite component are left out. Repeated rows all count, and a null id is hashed as
    the empty text. Other columns are ignored, whatever their names. A vector so far from the origin
    that a distance could exceed 64 bits is an error.

    Once a round moves no vector, the remaining ones could change nothing and are not run.
    """
    vectors = _quantize_vectors(embeddings, settings, id_column, vector)
    centroids = _init_centroids(vectors, settings)
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    search = ShallotSearch(centroids)
    for _ in range(settings.rounds):
        vectors = stored(
            vectors.mapInArrow(search.assign, BOUNDED_VECTORS_SCHEMA), "bounded_vectors"
        )
        changes = _compute_cluster_deltas(vectors).collect()
        for cluster, size, change in changes:
            sizes[cluster] += size
            sums[cluster] += change
        means = sums // np.maximum(sizes, 1)[:, None]
        search = ShallotSearch(
            np.where(sizes[:, None] > 0, means, centroids), centroids
        )
        centroids = search.centroids
        if not changes:
            break

    members = stored(
        vectors.mapInArrow(search.measure, MEMBERS_SCHEMA), "cluster_members"
    )
    return ClusteringResult(
        members.withColumnRenamed("id", id_column),
        _summarize_clusters(members, centroids),
    )


def assign_vectors(
    embeddings: DataFrame,
    clusters: DataFrame,
    settings: ClusteringSettings = ClusteringSettings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``members`` that further vectors would be of stored ``clusters``, in one pass.

    No centroid moves and nothing is shuffled. ``settings`` must have the scale and the dimensions
    with which the clusters were found. Ties and odd rows fare as in ``cluster_vectors``.
    """
    known = clusters.select("cluster", "centroid")
    known = sorted(collect_bounded(known, "The table of clusters", MAX_CLUSTERS))
    shapes = [(cluster, len(centroid)) for cluster, centroid in known]
    if not known or shapes != [
        (cluster, settings.dimensions) for cluster in range(len(known))
    ]:
        raise ModelError(
            f"Expected clusters 0, 1, ... of {settings.dimensions} dimensions"
        )
    search = ShallotSearch(np.array([centroid for _, centroid in known], np.int64))
    vectors = _quantize_vectors(embeddings, settings, id_column, vector)
    return vectors.mapInArrow(search.measure, MEMBERS_SCHEMA).withColumnRenamed(
        "id", id_column
    )


class DistanceBounds(NamedTuple):
    """Per vector: its centroid, the runner-up, and the bounds on their distances, not squared."""

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


class ShallotSearch:
    """The search of one round. ``earlier`` are the centroids for which the stored bounds hold."""

    def __init__(
        self, centroids: np.ndarray, earlier: np.ndarray | None = None
    ) -> None:
        self.centroids, count = centroids, len(centroids)
        moved = centroids - (centroids if earlier is None else earlier)
        self.moves = _sqrt_upper_bound(_squared_norms(moved))
        farthest, runner_up = np.sort(np.append(self.moves, [0, 0]))[:-3:-1]
        self.moves_of_others = np.where(self.moves == farthest, runner_up, farthest)

        gaps = np.array(
            [_squared_norms(centroids - each) for each in centroids], np.int64
        )
        gaps = _sqrt_lower_bound(gaps.reshape(count, count))
        np.fill_diagonal(gaps, MAX_DISTANCE)
        self.neighbours = np.argsort(gaps, axis=1).astype(np.int16)
        self.gaps = np.sort(gaps, axis=1)

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, bounds in self._settled(batches):
            unassigned = np.full(len(rows), NO_CLUSTER, np.int32)
            earlier = rows["cluster"] if "cluster" in rows.column_names else unassigned
            kept = {"id": rows["id"], "vector": rows["vector"], "earlier": earlier}
            yield pa.record_batch(kept | bounds._asdict())

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points, (cluster, *_) in self._settled(batches):
            distance = self.distances(points, cluster)
            yield pa.record_batch(
                {"id": rows["id"], "cluster": cluster, "distance": distance}
            )

    def distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        return _squared_norms(points - self.centroids[clusters])

    def start(self, points: np.ndarray) -> DistanceBounds:
        """The bounds of vectors that have none yet. Any two centroids will do to begin with."""
        first = np.zeros(len(points), np.int32)
        second = self.neighbours[first, 0].astype(np.int32)
        return self._search(points, first, self.distances(points, first), second)

    def update(self, points: np.ndarray, bounds: DistanceBounds) -> DistanceBounds:
        """Loosen the bounds by the centroids' moves, and search where they no longer decide.

        A vector is also settled if it is nearer to its centroid than half the way to any other.
        Both tests are strict, since a tie may belong to another centroid.
        """
        cluster = bounds.cluster.copy()
        second = bounds.second.copy()
        upper = bounds.upper + self.moves[cluster]
        lower = np.maximum(bounds.lower - self.moves_of_others[cluster], 0)
        safe = np.maximum(lower, self.gaps[cluster, 0] // 2)

        loose = np.flatnonzero(upper >= safe)
        own = self.distances(points[loose], cluster[loose])
        upper[loose] = _sqrt_upper_bound(own)
        is_open = upper[loose] >= safe[loose]
        at = loose[is_open]
        found = self._search(points[at], cluster[at], own[is_open], second[at])
        cluster[at], second[at], upper[at], lower[at] = found
        return DistanceBounds(cluster, second, upper, lower)

    def _search(
        self,
        points: np.ndarray,
        cluster: np.ndarray,
        distance: np.ndarray,
        second: np.ndarray,
    ) -> DistanceBounds:
        """The two nearest centroids of each point, given its ``distance`` to ``cluster``.

        A centroid that is farther from the centre than the point's distances to the centre and to
        the runner-up together can be neither first nor second.
        """
        best = _NearestTwoCentroids(cluster, distance)
        scanning = np.flatnonzero(second != cluster)
        best.offer(
            scanning,
            second[scanning],
            self.distances(points[scanning], second[scanning]),
        )
        centre = best.first.copy()
        known = best.second.copy()
        reach = _sqrt_upper_bound(best.nearest)

        for place in range(len(self.centroids) - 1):
            radius = reach[scanning] + _sqrt_upper_bound(best.next_nearest[scanning])
            scanning = scanning[self.gaps[centre[scanning], place] <= radius]
            if not len(scanning):
                break
            at = scanning[self.neighbours[centre[scanning], place] != known[scanning]]
            candidates = self.neighbours[centre[at], place]
            best.offer(at, candidates, self.distances(points[at], candidates))
        upper = _sqrt_upper_bound(best.nearest)
        lower = _sqrt_lower_bound(best.next_nearest)
        return DistanceBounds(best.first, best.second, upper, lower)

    def _settled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Small runs of rows, each with its points and their bounds for this round."""
        step = max(VALUES_PER_BATCH // self.centroids.shape[1], 1)
        for batch in batches:
            for rows in (batch[at : at + step] for at in range(0, len(batch), step)):
                points = (
                    rows["vector"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(rows), -1)
                    .astype(np.int64)
                )
                if "cluster" in rows.column_names:
                    earlier = DistanceBounds(
                        *(rows[name].to_numpy() for name in DistanceBounds._fields)
                    )
                    yield rows, points, self.update(points, earlier)
                else:
                    yield rows, points, self.start(points)


class _NearestTwoCentroids:
    """The two nearest centroids of each point so far, with their squared distances."""

    def __init__(self, cluster: np.ndarray, distance: np.ndarray) -> None:
        self.first = cluster.copy()
        self.nearest = distance.copy()
        self.second = cluster.copy()
        self.next_nearest = np.full(len(cluster), MAX_DISTANCE)

    def offer(
        self, at: np.ndarray, clusters: np.ndarray, distances: np.ndarray
    ) -> None:
        counts = distances <= self.next_nearest[at]
        at = at[counts]
        clusters = clusters[counts]
        distances = distances[counts]
        first, nearest = self.first[at], self.nearest[at]
        wins = (distances < nearest) | ((distances == nearest) & (clusters < first))
        self.first[at] = np.where(wins, clusters, first)
        self.second[at] = np.where(wins, first, clusters)
        self.nearest[at] = np.minimum(distances, nearest)
        self.next_nearest[at] = np.maximum(distances, nearest)


def _quantize_vectors(
    embeddings: DataFrame, settings: ClusteringSettings, id_column: str, vector: str
) -> DataFrame:
    vectors = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("components"),
    )
    is_finite = "forall(components, x -> nvl(abs(x) < DOUBLE('inf'), FALSE))"
    usable = vectors.filter(f"size(components) = {settings.dimensions} AND {is_finite}")

    longest = MAX_NORM / settings.scale
    complaint = literal(
        f"A vector's norm is beyond {longest:g}; scale the vectors down"
    )
    return project(
        usable,
        "id",
        vector=f"""IF(aggregate(components, 0D, (sum, x) -> sum + x * x) > {literal(longest**2)},
                      raise_error({complaint}),
                      transform(components, x -> INT(floor({settings.scale} * x))))""",
    )


def _init_centroids(vectors: DataFrame, settings: ClusteringSettings) -> np.ndarray:
    draw = f"sha2(concat('{settings.seed}:', nvl(STRING(id), '')), 256)"
    in_order = project(vectors, draw=draw, vector="vector").orderBy("draw", "vector")
    rows = sorted(
        stored(in_order.limit(settings.clusters), "first_centroids").collect()
    )
    return np.array([row.vector for row in rows], np.int64).reshape(
        -1, settings.dimensions
    )


def _compute_cluster_deltas(vectors: DataFrame) -> DataFrame:
    """What each cluster's size and sum gain by the vectors that came, less those that left."""
    moves = vectors.filter("cluster != earlier").selectExpr(
        "stack(2, cluster, 1, earlier, -1) AS (cluster, sign)", "vector"
    )
    values = moves.filter(f"cluster != {NO_CLUSTER}").selectExpr(
        "cluster", "sign", "posexplode(vector) AS (place, value)"
    )
    sums = aggregate(
        values, "cluster", "place", size="sum(sign)", change="sum(sign * value)"
    )
    in_order = "array_sort(collect_list(struct(place, change))).change"
    return aggregate(sums, "cluster", size="max(size)", change=in_order)


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    totals = aggregate(
        members, "cluster", size="count(*)", inertia="sum(distance)"
    ).collect()
    by_cluster = {cluster: measures for cluster, *measures in totals}
    inertia = sum(row.inertia for row in totals)
    records = (
        (cluster, centroid, *by_cluster.get(cluster, (0, 0)), inertia)
        for cluster, centroid in enumerate(centroids.tolist())
    )
    columns = "cluster int, centroid array<int>, size long, cluster_inertia long, inertia long"
    return create_small_dataframe(members.sparkSession, records, columns)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    """An integer that is not below the square root, whichever way a float rounds it."""
    return np.ceil(np.sqrt(squares) * (1 + 1e-15)).astype(np.int64)


def _sqrt_lower_bound(squares: np.ndarray) -> np.ndarray:
    return (np.sqrt(squares) * (1 - 1e-15)).astype(np.int64)
