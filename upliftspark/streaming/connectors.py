"""File sources and an exactly-once sink for the streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from upliftspark.errors import InputError
from upliftspark.runtime import union_all
from upliftspark.sources import files
from upliftspark.sources.csv_folders import DELIVERIES_TABLE, CsvInputs, to_file_listing
from upliftspark.sources.schemas import ALL_INPUTS, DELIVERY_COLUMNS, InputSpec, to_ddl
from upliftspark.sources.store import BatchHandler, Store, apply_stream_batch
from upliftspark.sources.tables import get_table_path

# A backlog is processed in micro-batches of at most this many files.
MAX_FILES_PER_BATCH = 1000

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _stream_table(
    spark: SparkSession, path: str, columns: Mapping[str, str], max_files: int
) -> DataFrame:
    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    return reader.schema(to_ddl(columns)).parquet(path)


def stream_input(
    spark: SparkSession,
    folder: str,
    source: InputSpec,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in an input's ``NAME.parquet`` folder."""
    return _stream_table(
        spark, get_table_path(folder, source.table), source.columns, max_files
    )


def stream_deliveries(
    spark: SparkSession, folder: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream CSV deliveries from the deliveries table, falling back to the inputs' CSV folders.

    For CSV folders, only the file names are streamed, so the files may be of any size.
    """
    table_path = get_table_path(folder, DELIVERIES_TABLE)
    if files.exists(spark, table_path):
        return _stream_table(spark, table_path, DELIVERY_COLUMNS, max_files)
    paths = CsvInputs.of_folder(spark, folder).paths

    def stream_file_listing(source: InputSpec) -> DataFrame:
        reader = spark.readStream.option("maxFilesPerTrigger", max_files)
        path = files.escape_glob(paths[source.table])
        return to_file_listing(
            reader.load(path, "binaryFile", _BINARY_FILE_COLUMNS), source
        )

    available_sources = [s for s in ALL_INPUTS if files.exists(spark, paths[s.table])]
    if not available_sources:
        raise InputError(f"Missing input: no CSV deliveries in {folder}")
    return union_all(map(stream_file_listing, available_sources))


def create_store_writer(
    stream: DataFrame, folder: str, handler: BatchHandler, settings: object = None
) -> DataStreamWriter:
    """Create a writer that applies ``handler`` to the store in ``folder`` once per micro-batch.

    The checkpoint is kept in the same folder because it is only valid together with these tables.
    The stream fails if the existing rows were computed with different ``settings``.
    """

    def validate_and_apply(store: Store, batch_df: DataFrame) -> None:
        if store.change_settings(settings):
            raise InputError(
                f"{folder} was built under other rules or another model; replay into a new folder"
            )
        handler(store, batch_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_stream_batch(batch_df, folder, validate_and_apply, "stream", batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    return writer.foreachBatch(process_batch)
