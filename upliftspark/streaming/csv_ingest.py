"""Streaming ingestion of CSV deliveries into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from upliftspark.config import DEFAULT_CSV, CsvRules
from upliftspark.functions.sql import aggregate, project
from upliftspark.plans.incremental import filter_new_deliveries
from upliftspark.runtime import cached, map_concurrently, union_all
from upliftspark.sources import csv_records
from upliftspark.sources.csv_folders import read_listed_files
from upliftspark.sources.schemas import ALL_INPUTS, InputSpec
from upliftspark.sources.store import Store, Table
from upliftspark.streaming.connectors import create_store_writer

QUARANTINE = Table("quarantine")
LOADED_FILES = Table("loaded_files")


def ingest_deliveries(
    deliveries: DataFrame, folder: str, rules: CsvRules = DEFAULT_CSV
) -> DataStreamWriter:
    """Append valid records to one typed table per input, and quarantine invalid records.

    Each micro-batch is parsed once and committed to all tables atomically. A file missing a
    required column is quarantined in full so that it cannot block later files. A duplicate
    ``file_id``, in the same batch or a later one, is skipped.
    """

    def ingest_batch(store: Store, batch_df: DataFrame) -> None:
        if "csv_text" in batch_df.columns:
            new_deliveries = filter_new_deliveries(batch_df, store, LOADED_FILES)
            records = csv_records.parse_deliveries(new_deliveries, rules=rules)
        elif batch_df.isEmpty():
            return
        else:
            records = read_listed_files(batch_df, _get_last_file_id(store) + 1, rules)
        with cached(records) as parsed:
            store.append(
                LOADED_FILES, csv_records.count_records(parsed, "file_id", "file_name")
            )
            outputs = [
                (Table(s.table), csv_records.get_valid_records(parsed, s))
                for s in ALL_INPUTS
            ]
            outputs.append((QUARANTINE, csv_records.get_rejected_records(parsed)))
            map_concurrently(store.spark, lambda output: store.append(*output), outputs)

    return create_store_writer(deliveries, folder, ingest_batch)


def _get_last_file_id(store: Store) -> int:
    if not store.has_table(LOADED_FILES):
        return 0
    return aggregate(store.read(LOADED_FILES), last="nvl(max(file_id), 0)").first().last


def read_ingested_input(
    spark: SparkSession, folder: str, source: InputSpec
) -> DataFrame:
    """Read the typed records ingested so far for one input, each with its ``file_id``."""
    return Store(spark, folder).read(Table(source.table))


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize stored data per input: files, loaded and rejected rows, members and latest time."""
    store = Store(spark, folder)
    records = union_all(
        csv_records.as_records(store.read(Table(s.table)), s) for s in ALL_INPUTS
    )
    loaded = aggregate(
        records,
        "file_name",
        loaded_rows="count(*)",
        members="count(DISTINCT member_id)",
        latest_ts="max(ts)",
    )
    rejected = aggregate(store.read(QUARANTINE), "file_name", rejected_rows="count(*)")
    file_counts = aggregate(store.read(LOADED_FILES), "file_name", files="sum(files)")
    summary = file_counts.join(loaded, "file_name", "left").join(
        rejected, "file_name", "left"
    )
    columns = (
        "file_name",
        "files",
        "loaded_rows",
        "rejected_rows",
        "members",
        "latest_ts",
    )
    return project(summary.fillna(0), *columns)
