"""A coarse quantizer, trained on the data, that assigns similar vectors to the same cells.

Embeddings share a common direction and form clusters, so data-independent cells are skewed. Here,
a cell's centre is the mean plus one centroid from each of a few small codebooks, each trained on
the residuals of the previous ones (residual quantization; Chen, Guan and Wang, Sensors 2010). A
bounded sample can thus produce any number of cells. Vectors are assigned to their nearest cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

MAX_CODEBOOK_SIZE = 64
MIN_TRIAL_PAIRS = 100
KMEANS_ITERATIONS = 5
PROBE_COUNTS = (2, 3, 4, 6, 8, 11, 14, 18, 22, 27, 33, 40, 48, 56, 70, 90, 128)
VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CoarseQuantizer:
    """Assigns each vector to ``probes`` cells, or all if fewer. No codebooks means one cell."""

    mean: np.ndarray | float = 0.0
    codebooks: tuple[np.ndarray, ...] = ()
    probes: int = 1

    def nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell ids for each vector, using beam search over the codebooks."""
        batch_size = max(
            VALUES_PER_BATCH
            // (self.probes * max(unit_vectors.shape[1], MAX_CODEBOOK_SIZE)),
            1,
        )
        batches = np.split(
            (unit_vectors - self.mean).astype(np.float32),
            range(batch_size, len(unit_vectors), batch_size),
        )
        return np.concatenate([self._search(batch[:, None]) for batch in batches])

    def centres(self, cell_ids: np.ndarray) -> np.ndarray:
        centres = self.mean
        for codebook in reversed(self.codebooks):
            cell_ids, codes = np.divmod(cell_ids, len(codebook))
            centres = centres + codebook[codes]
        return centres

    def _search(self, residuals: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(residuals))[:, None]
        cell_ids = np.zeros_like(row_indices)
        for codebook in self.codebooks:
            distances = _centroid_distances(
                residuals.reshape(-1, residuals.shape[2]), codebook
            )
            distances = distances.reshape(len(row_indices), -1)
            beam_width = min(self.probes, distances.shape[1])
            parents, codes = np.divmod(
                distances.argpartition(beam_width - 1)[:, :beam_width], len(codebook)
            )
            residuals = residuals[row_indices, parents] - codebook[codes]
            cell_ids = cell_ids[row_indices, parents] * len(codebook) + codes
        return cell_ids


def fit_coarse_quantizer(
    sample: np.ndarray,
    cells_per_probe: float,
    threshold: float,
    target_recall: float,
    seed: int,
) -> CoarseQuantizer:
    """Fit the quantizer with the fewest probes that reaches ``target_recall`` on synthetic pairs.

    Each unit vector in ``sample`` is paired with a neighbour at a cosine similarity of exactly
    ``threshold``, in a direction in which the sample varies. Recall is the fraction of pairs that
    share a cell. If no probe count reaches the target, the cell count is reduced, down to a single
    cell. A sample too small to estimate recall also gets a single cell. Near-duplicates are removed
    first so that a large group does not bias the centroids.
    """
    rng = np.random.default_rng(seed)
    sample = _deduplicate_sample(sample, threshold)
    single_cell = CoarseQuantizer(sample.mean(axis=0))
    neighbours = _make_trial_neighbours(sample, threshold, rng)
    while cells_per_probe > PROBE_COUNTS[0] and len(sample) >= MIN_TRIAL_PAIRS:
        for probes in (count for count in PROBE_COUNTS if count < cells_per_probe):
            quantizer = _fit_codebooks(
                single_cell, sample, probes * cells_per_probe, rng
            )
            quantizer = replace(quantizer, probes=probes)
            pair_cell_ids = np.sort(
                np.hstack([quantizer.nearest(sample), quantizer.nearest(neighbours)])
            )
            if (np.diff(pair_cell_ids) == 0).any(axis=1).mean() >= target_recall:
                return quantizer
        cells_per_probe /= 4
    return single_cell


def _fit_codebooks(
    quantizer: CoarseQuantizer,
    sample: np.ndarray,
    n_cells: float,
    rng: np.random.Generator,
) -> CoarseQuantizer:
    """Fit codebooks for about ``n_cells`` cells, running k-means on the residuals at each level."""
    residuals = (sample - quantizer.mean).astype(np.float32)
    codebooks = []
    for levels_left in range(math.ceil(math.log(n_cells, MAX_CODEBOOK_SIZE)), 0, -1):
        size = min(math.ceil(n_cells ** (1 / levels_left)), len(sample))
        codebook = rng.choice(residuals, size, replace=False)
        for _ in range(KMEANS_ITERATIONS):
            assignments = np.eye(size, dtype=np.float32)[
                _centroid_distances(residuals, codebook).argmin(axis=1)
            ]
            codebook = (codebook + assignments.T @ residuals) / (
                1 + assignments.sum(axis=0)[:, None]
            )
        residuals = (
            residuals
            - codebook[_centroid_distances(residuals, codebook).argmin(axis=1)]
        )
        codebooks.append(codebook)
        n_cells /= size
    return replace(quantizer, codebooks=tuple(codebooks))


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    points = sample.astype(np.float32)
    batch_size = max(VALUES_PER_BATCH // len(sample), 1)
    batches = np.split(points, range(batch_size, len(points), batch_size))
    first_matches = np.concatenate(
        [(batch @ points.T >= threshold).argmax(1) for batch in batches]
    )
    return sample[np.unique(first_matches)]


def _make_trial_neighbours(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    directions = rng.permutation(sample) - rng.permutation(sample)
    directions += 1e-6 * rng.standard_normal(sample.shape)
    directions -= (directions * sample).sum(axis=1, keepdims=True) * sample
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return threshold * sample + math.sqrt(1 - threshold**2) * directions


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.einsum("ij,ij->i", centroids, centroids)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    return distances
