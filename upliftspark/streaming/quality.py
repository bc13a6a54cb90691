"""Daily null and duplicate counts for the streaming web log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from upliftspark.functions.dates import to_date
from upliftspark.functions.sql import aggregate, project, with_columns
from upliftspark.operators.quality import get_dedup_keys
from upliftspark.sources.store import Store, Table
from upliftspark.streaming.connectors import create_store_writer

_NULL_COUNTS = {
    "null_ids": "count_if(member_id IS NULL)",
    "null_urls": "count_if(url IS NULL)",
    "null_titles": "count_if(title IS NULL)",
    "null_descriptions": "count_if(description IS NULL)",
}

# Duplicates share a partition: a six-hour window, or a hash bucket if the timestamp is null.
SEEN_ROWS = Table(
    "seen_rows",
    partition_by="slice",
    partition_value="log_day || '_' || nvl(hour(row_key.ts) DIV 6, pmod(hash(row_key), 8))",
)
DAILY_QUALITY = Table(
    "daily_quality",
    keys=("log_day",),
    merge={
        name: f"sum({name})" for name in ("row_count", *_NULL_COUNTS, "duplicate_rows")
    },
)


def track_log_quality(web_visits: DataFrame, folder: str) -> DataStreamWriter:
    """Update the stored daily quality metrics with each micro-batch of the web log.

    Duplicates are detected no matter how late they arrive. Every distinct row is stored, with a
    hash in place of its text. Each batch is compared only against the time partitions that its
    rows fall into.
    """
    return create_store_writer(web_visits, folder, _update_quality_metrics)


def current_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read(DAILY_QUALITY)


def _update_quality_metrics(store: Store, batch: DataFrame) -> None:
    day_expr = f"coalesce(STRING({to_date('ts')}), 'unknown') AS log_day"
    key_expr = f"struct({', '.join(get_dedup_keys(batch))}) AS row_key"
    distinct_rows = aggregate(
        batch, day_expr, key_expr, row_count="count(*)", **_NULL_COUNTS
    )
    batch_rows = store.append(SEEN_ROWS, distinct_rows)
    committed_store = store.as_committed()
    counts = with_columns(batch_rows, duplicate_rows="row_count - 1")
    if committed_store.has_table(SEEN_ROWS):
        duplicates = project(
            _find_cross_batch_duplicates(committed_store, batch_rows),
            "log_day",
            duplicate_rows="1L",
        )
        counts = counts.unionByName(duplicates, allowMissingColumns=True)
    store.upsert(DAILY_QUALITY, counts)


def _find_cross_batch_duplicates(
    committed_store: Store, batch_rows: DataFrame
) -> DataFrame:
    """Return the batch's distinct row keys that also appeared in an earlier batch."""
    keys = ("log_day", "row_key")
    return (
        committed_store.look_up(SEEN_ROWS, batch_rows, *keys).select(*keys).distinct()
    )
