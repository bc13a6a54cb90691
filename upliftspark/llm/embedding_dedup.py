"""Find near-duplicate vectors using binary codes with error bounds (RaBitQ; Gao and Long, SIGMOD 2024).

Each unit vector is randomly rotated and its cell's centroid is subtracted. The signs of the residual
form its *code*, and the inner product of code and residual is stored as its correction *factor*.
Together they give an unbiased estimate, with known variance, of the cosine similarity to any other
vector in the cell. That query vector is quantized to four bits per dimension by stochastic rounding.

Only these five bits per dimension are shuffled to the cells for candidate generation. Full vectors
are paired up and compared in double precision only if a confidence bound meets the threshold.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from upliftspark.functions.sql import aggregate, project, with_columns
from upliftspark.llm.cells import CoarseQuantizer, fit_coarse_quantizer
from upliftspark.llm.frames import salted_join
from upliftspark.llm.linking import (
    BlockSize,
    group_exact_duplicates,
    find_connected_components,
    merge_roots,
    get_tile_pairs,
)
from upliftspark.sources.tables import stored

CODE_WORD_BITS = 64
QUERY_LEVELS = 15
ROTATION_ROUNDS = 3
CELL_BITS = 40
VALUES_PER_BATCH = 1 << 19

# Exceeds the worst-case single-precision rounding error of an estimate.
ROUNDING_TOLERANCE = 1e-5

CODES_SCHEMA = """struct<signs: binary, factor: float, levels: binary, lowest: float, step: float,
    norm: float>"""
SKETCHES_SCHEMA = (
    f"id long, digest string, sketch struct<codes: {CODES_SCHEMA}, cells: array<long>>"
)


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for embedding deduplication.

    ``recall`` is the fraction of calibration pairs at ``threshold`` that must share a cell.
    Cells hold ``cell_items`` vectors on average, so their number grows with the table. They are
    fitted on at most ``sample_vectors`` vectors with ``sample_values`` components in total.
    ``confidence`` is the width of the bound in standard deviations of the estimate.
    """

    threshold: float = 0.95
    recall: float = 0.999
    confidence: float = 5.0
    cell_items: int = 320
    sample_vectors: int = 8_192
    sample_values: int = 1 << 22
    seed: int = 42
    block: BlockSize = BlockSize()

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(f"Out of range: {self}")


def find_embedding_components(
    embeddings: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id`` and ``kept`` flag.

    Pairs below the threshold are never linked. ``component_id`` is the smallest id in the connected
    component, and that vector is the one kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are pairs with different dimensions. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the vector with the smallest digest. Any dimension is supported, empty
    input produces empty output, and other columns are ignored regardless of name.
    """
    vectors = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    digest = (
        "concat_ws(':', hex(xxhash64(vector)), hex(xxhash64(size(vector), vector)))"
    )
    vectors = with_columns(vectors, digest=digest)
    encoder = EmbeddingEncoder.fit(
        *_sample_distinct_vectors(vectors, settings), settings
    )
    duplicate_groups = group_exact_duplicates(
        vectors.mapInArrow(encoder.sketches, SKETCHES_SCHEMA)
    )
    candidates = stored(
        _find_candidate_groups(vectors, duplicate_groups.items, encoder), "plausible"
    )
    components = find_connected_components(
        duplicate_groups, candidates, vectors, encoder.verify, settings.block
    )
    return components.select(
        col("id").alias(id_column),
        "n_links",
        col("class_id").alias("component_id"),
        (col("id") == col("class_id")).alias("kept"),
    )


def _sample_distinct_vectors(
    vectors: DataFrame, settings: EmbeddingSettings
) -> tuple[pa.Array, int]:
    """Return a bounded sample of the distinct vectors and the approximate distinct count."""
    num_distinct, avg_dim = aggregate(
        vectors,
        distinct="approx_count_distinct(digest)",
        length="greatest(avg(size(vector)), 1)",
    ).first()
    sample_size = min(
        settings.sample_vectors, math.ceil(settings.sample_values / avg_dim)
    )
    oversampled = vectors.filter(
        f"pmod(xxhash64(digest), {max(num_distinct, 1)}) < {2 * sample_size}"
    )
    sample = (
        oversampled.dropDuplicates(["digest"])
        .orderBy("digest")
        .limit(sample_size)
        .select("vector")
    )
    return sample.toArrow()["vector"].combine_chunks(), num_distinct


def _find_candidate_groups(
    vectors: DataFrame, items: DataFrame, encoder: EmbeddingEncoder
) -> DataFrame:
    """Bucket candidate duplicates by comparing their codes. Oversized cells are split into tiles."""
    block_size = encoder.settings.block
    join_keys = ["id", "digest"]
    cell_sizes = aggregate(
        project(items, cell="explode(sketch.cells)"), "cell", group_size="count(*)"
    )
    oversized_cells = cell_sizes.filter(f"group_size > {block_size.items}")
    assigned = vectors.join(
        items.select(*join_keys, "sketch.cells"), join_keys
    ).dropDuplicates(join_keys)
    members = assigned.mapInArrow(
        encoder.cell_members, f"id long, cell long, codes {CODES_SCHEMA}"
    )
    members = with_columns(
        salted_join(members, oversized_cells, "cell", "left"),
        blocks=f"ceil(nvl(group_size, 1) / {block_size.items})",
        block="pmod(xxhash64(id), blocks)",
    )
    tiled = project(
        with_columns(members, partner="explode(sequence(0L, blocks - 1))"),
        "id",
        "codes",
        "cell",
        "block",
        low="least(block, partner)",
        high="greatest(block, partner)",
    )
    groups = tiled.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: encoder.plausible_groups(tile),
        "id long, bucket long, payload_bytes long",
    )
    return groups.distinct()


class EmbeddingEncoder:
    """Encodes and compares vectors on executors. Rotations are seeded, so all tasks share them."""

    def __init__(self, settings: EmbeddingSettings) -> None:
        self.settings = settings
        self.cells: dict[int, CoarseQuantizer] = defaultdict(CoarseQuantizer)

    @classmethod
    def fit(
        cls, sample: pa.Array, total: int, settings: EmbeddingSettings
    ) -> EmbeddingEncoder:
        """Fit a coarse quantizer per vector dimension on a ``sample`` drawn from ``total`` vectors.

        Dimensions missing from the sample fall back to a single cell.
        """
        encoder = cls(settings)
        fit_args = (settings.threshold, settings.recall, settings.seed)
        for _, unit_vectors in _group_by_dimension(pa.record_batch({"vector": sample})):
            valid_vectors = encoder._rotated(unit_vectors)[unit_vectors.any(axis=1)]
            cells_per_probe = (
                total * len(valid_vectors) / len(sample) / settings.cell_items
            )
            if len(valid_vectors):
                encoder.cells[unit_vectors.shape[1]] = fit_coarse_quantizer(
                    valid_vectors, cells_per_probe, *fit_args
                )
        return encoder

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in chain.from_iterable(
            map(_group_by_dimension, batches)
        ):
            is_invalid = pa.array(~unit_vectors.any(axis=1))
            cells = self.cells[unit_vectors.shape[1]].nearest(
                self._rotated(unit_vectors)
            )
            cells = pa.array(list(cells), pa.list_(pa.int64()))
            sketch = pa.StructArray.from_arrays(
                [self.codes(unit_vectors), cells], ["codes", "cells"], mask=is_invalid
            )
            digest = pc.if_else(is_invalid, None, rows["digest"])
            yield pa.record_batch(
                {"id": rows["id"], "digest": digest, "sketch": sketch}
            )

    def cell_members(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per vector and assigned cell, encoded relative to that cell's centroid."""
        for rows, unit_vectors in chain.from_iterable(
            map(_group_by_dimension, batches)
        ):
            dim = unit_vectors.shape[1]
            rotated = self._rotated(unit_vectors)
            ids = rows["id"].to_numpy()
            cells = rows["cells"].flatten().to_numpy()
            row_idx = np.arange(len(cells)) // (len(cells) // len(rows))
            chunk_size = max(VALUES_PER_BATCH // rotated.shape[1], 1)
            for chunk in (
                slice(i, i + chunk_size) for i in range(0, len(cells), chunk_size)
            ):
                codes = self._codes(
                    rotated[row_idx[chunk]] - self.cells[dim].centres(cells[chunk])
                )
                cell_ids = cells[chunk] + (dim << CELL_BITS)
                yield pa.record_batch(
                    {"id": ids[row_idx[chunk]], "cell": cell_ids, "codes": codes}
                )

    def codes(self, unit_vectors: np.ndarray) -> pa.StructArray:
        """Encode vectors relative to the global mean, so codes are comparable across cells."""
        return self._codes(
            self._rotated(unit_vectors) - self.cells[unit_vectors.shape[1]].mean
        )

    def estimates(self, codes: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise cosine estimates and the error margins that apply to true matches.

        A code's error comes only from the component of the query orthogonal to the encoded vector.
        For a true match, the norm of that component is at most the distance between the two.
        """
        signs, factor, levels, *scalars = codes.flatten()
        factor, lowest, step, norm = (
            column.to_numpy()[:, None] for column in (factor, *scalars)
        )
        signs = np.unpackbits(_binary_to_matrix(signs), axis=1)
        levels = _binary_to_matrix(levels)
        bits = signs.shape[1]
        corrected = (2 * signs.astype(np.float32) - 1) * (
            norm / factor / math.sqrt(bits)
        )
        queries = lowest + step * np.hstack([levels >> 4, levels & QUERY_LEVELS])
        code_var = (
            np.maximum(1 - factor**2, 0)
            * 2
            * (1 - self.settings.threshold)
            / (bits - 1)
        )
        rounding_var = step.T**2 / 4
        error_margin = np.sqrt(code_var + rounding_var) * (
            self.settings.confidence * norm / factor
        )
        centroid_term = (1 - norm**2) / 2
        return corrected @ queries.T + centroid_term + centroid_term.T, error_margin

    def plausible_groups(self, tile: pa.Table) -> pa.Table:
        codes = tile["codes"].combine_chunks()
        is_candidate = self._plausible(codes) & get_tile_pairs(tile)
        ids = tile["id"].to_numpy()
        roots = ids.copy()
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            merge_roots(roots, row, np.flatnonzero(is_candidate[row]))
        vector_bytes = np.full(len(ids), 8 * 8 * len(codes[0]["signs"].as_py()))
        groups = pa.table({"id": ids, "bucket": roots, "payload_bytes": vector_bytes})
        return groups.filter(is_candidate.any(axis=0) | is_candidate.any(axis=1))

    def verify(
        self, tile: pa.Table, pairs: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        codes = pc.struct_field(tile["sketch"], "codes").combine_chunks()
        is_candidate = self._plausible(codes) & pairs
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[row])
            yield row, candidates[
                unit_vectors[candidates] @ unit_vectors[row] >= self.settings.threshold
            ]

    def _plausible(self, codes: pa.StructArray) -> np.ndarray:
        """Return a mask of the pairs whose upper bounds meet the threshold in both directions."""
        estimates, error_margin = self.estimates(codes)
        meets_threshold = (
            estimates + error_margin >= self.settings.threshold - ROUNDING_TOLERANCE
        )
        return meets_threshold & meets_threshold.T

    def _codes(self, residuals: np.ndarray) -> pa.StructArray:
        bits = residuals.shape[1]
        norm = np.linalg.norm(residuals, axis=1)
        sign_projection = np.abs(residuals).sum(axis=1) / math.sqrt(bits)
        factor = np.divide(
            sign_projection, norm, out=np.ones_like(norm), where=norm > 0
        )
        lowest = residuals.min(axis=1, keepdims=True)
        step = np.maximum(
            np.ptp(residuals, axis=1, keepdims=True) / QUERY_LEVELS, 1e-12
        )
        dither = np.random.default_rng(self.settings.seed).random(bits)
        levels = np.minimum((residuals - lowest) / step + dither, QUERY_LEVELS).astype(
            np.uint8
        )
        fields = {
            "signs": _matrix_to_binary(np.packbits(residuals > 0, axis=1)),
            "factor": factor.astype(np.float32),
            "levels": _matrix_to_binary(
                levels[:, : bits // 2] << 4 | levels[:, bits // 2 :]
            ),
            "lowest": lowest.ravel().astype(np.float32),
            "step": step.ravel().astype(np.float32),
            "norm": norm.astype(np.float32),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pad vectors to a whole number of code words and apply a matrix-free random rotation.

        Alternates random sign flips with the Hartley transform, which preserves norms and angles.
        """
        dim = unit_vectors.shape[1]
        bits = CODE_WORD_BITS * max(math.ceil(dim / CODE_WORD_BITS), 1)
        rng = np.random.default_rng([self.settings.seed, dim])
        rotated = np.pad(unit_vectors, ((0, 0), (0, bits - dim)))
        for signs in rng.choice([-1.0, 1.0], (ROTATION_ROUNDS, bits)):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return rotated


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension and yield each group with its unit vectors."""
    dims = pc.list_value_length(batch["vector"]).fill_null(0)
    for dim in dims.unique():
        rows = batch.filter(pc.equal(dims, dim))
        yield rows, _normalize_vectors(rows["vector"])


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension. Those that cannot be normalized become zero."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(len(vectors), len(values) // len(vectors))
    with np.errstate(invalid="ignore"):
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
        return np.nan_to_num(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1])
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def _binary_to_matrix(rows: pa.Array) -> np.ndarray:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), b"")
    return np.frombuffer(joined[0].as_buffer(), np.uint8).reshape(len(rows), -1)
