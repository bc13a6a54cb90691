"""Run vectorized code over texts in batches small enough to fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 256 * 1024
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = "3m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    Each batch is copied several times off-heap. At Spark's default batch size, long texts use
    about 150 MB of executor memory overhead per task.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def slice_by_bytes(values: pa.Array, size: int) -> Iterator[slice]:
    """Return slices covering about ``size`` bytes each, without splitting any value."""
    batch_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
        // size
    )
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*batch_starts, len(values)]))


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and the complete texts of each batch of about ``BATCH_BYTES``.

    Nulls become empty strings, and invalid UTF-8 is decoded as the replacement character.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in slice_by_bytes(texts, BATCH_BYTES):
        yield row_slice, [
            text.decode(errors="replace") for text in texts[row_slice].to_pylist()
        ]


def map_texts(
    kernel: Callable[[list[str]], Sequence], text: str, result_type: str
) -> Column:
    """Apply ``kernel`` in batches, with one result per text. Only ``text`` is sent to Python."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        batch_results = [
            pa.array(kernel(batch), arrow_type) for _, batch in iter_text_batches(texts)
        ]
        return pa.chunked_array(batch_results, arrow_type).combine_chunks()

    return arrow_udf(apply_kernel, spark_type)(col(text).cast("string"))


def map_values(function: Callable, column: str, result_type: str) -> Column:
    """Apply ``function`` to each value in ``column``. Suits vectorized code on large values."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_function(values: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in values], arrow_type)

    return arrow_udf(apply_function, spark_type)(column)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges of ``sizes``, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position of every element in the given ranges."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )
