"""Discover CSV deliveries at explicit paths, in a data directory or in its ``csv_files`` table.

On disk, an input is a single file or a directory of part files, optionally compressed. ``file_id``
is assigned in order of modification time (truncated to seconds), then path, so moving or copying a
directory does not change which correction takes precedence. Zero-byte files, such as upload
completion markers, are not treated as deliveries and get no ID.
"""

from __future__ import annotations

import posixpath
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import DEFAULT_CSV, CsvRules
from upliftspark.errors import InputError
from upliftspark.functions.sql import literal, project
from upliftspark.runtime import collect_bounded, map_concurrently, union_all
from upliftspark.sources import files
from upliftspark.sources.csv_files import CsvFile, split_files
from upliftspark.sources.csv_records import parse_deliveries, parse_records
from upliftspark.sources.schemas import (
    ALL_INPUTS,
    DELIVERY_COLUMNS,
    InputSpec,
    get_inputs_by_name,
)
from upliftspark.sources.tables import read_declared_columns, get_table_path

DELIVERIES_TABLE = "csv_files"
DESCRIPTION_FILE = "inputs.toml"


@dataclass(frozen=True)
class CsvInputs:
    """Input paths keyed by table name, and the CSV parsing rules used to read them."""

    paths: Mapping[str, str]
    rules: CsvRules = DEFAULT_CSV

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> CsvInputs:
        """Resolve the default ``train/`` and ``test/`` files with any ``inputs.toml`` overrides.

        The config accepts the fields of ``CsvRules`` and a ``paths`` table. Relative paths are
        resolved against ``data_dir``. An unknown key or input raises an error.
        """
        config_path = f"{data_dir}/{DESCRIPTION_FILE}"
        config_text = (
            files.read_text(spark, config_path)
            if files.exists(spark, config_path)
            else ""
        )
        try:
            config = tomllib.loads(config_text)
            path_overrides = config.pop("paths", {})
            rules = CsvRules(**config)
        except (TypeError, ValueError) as error:
            raise InputError(f"{config_path}: {error}") from error
        paths = {
            source.table: f"{data_dir}/{source.file_name}" for source in ALL_INPUTS
        }
        for source in get_inputs_by_name(path_overrides):
            path = path_overrides[source.table]
            paths[source.table] = (
                path if urlsplit(path).scheme else posixpath.join(data_dir, path)
            )
        return cls(paths, rules)

    def read(self, spark: SparkSession, sources: Sequence[InputSpec]) -> DataFrame:
        """Read and parse the files for ``sources``, using each file's own header."""

        def list_source_files(source: InputSpec) -> DataFrame:
            path = files.escape_glob(
                files.require_path(spark, self.paths[source.table])
            )
            return to_file_listing(
                spark.read.load(path, "binaryFile", recursiveFileLookup=True), source
            )

        return read_listed_files(
            union_all(map_concurrently(spark, list_source_files, sources)),
            1,
            self.rules,
        )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries table in ``data_dir``."""
    return read_declared_columns(
        spark, get_table_path(data_dir, DELIVERIES_TABLE), DELIVERY_COLUMNS
    )


def get_csv_paths(
    spark: SparkSession, data_dir: str, sources: Sequence[InputSpec]
) -> list[str]:
    """Return the file and directory paths that ``read_csv_records`` depends on."""
    table_path = get_table_path(data_dir, DELIVERIES_TABLE)
    config_path = f"{data_dir}/{DESCRIPTION_FILE}"
    existing_paths = [
        path for path in (table_path, config_path) if files.exists(spark, path)
    ]
    if table_path in existing_paths:
        return existing_paths
    input_paths = CsvInputs.of_folder(spark, data_dir).paths
    return existing_paths + [input_paths[source.table] for source in sources]


def read_csv_records(
    spark: SparkSession, data_dir: str, sources: Sequence[InputSpec]
) -> DataFrame:
    """Read and parse ``sources`` from the deliveries table if present, otherwise from CSV files."""
    inputs = CsvInputs.of_folder(spark, data_dir)
    if files.exists(spark, get_table_path(data_dir, DELIVERIES_TABLE)):
        return parse_deliveries(read_deliveries(spark, data_dir), sources, inputs.rules)
    return inputs.read(spark, sources)


def to_file_listing(binary_files_df: DataFrame, source: InputSpec) -> DataFrame:
    """List an input's files from batch or streaming ``binaryFile`` rows, without opening them."""
    return project(
        binary_files_df,
        second="unix_seconds(modificationTime)",
        path="path",
        uri="_metadata.file_path",
        file_name=literal(source.file_name),
        size="length",
    )


def read_listed_files(
    listing_df: DataFrame, first_id: int, rules: CsvRules
) -> DataFrame:
    """Read and parse the files in ``listing_df``, assigning file IDs starting at ``first_id``.

    The listing is collected to the driver, where Spark keeps its own list of input files anyway.
    """
    sorted_rows = sorted(collect_bounded(listing_df, "The list of CSV files"))
    csv_files = [
        CsvFile(file_id, *row[1:]) for file_id, row in enumerate(sorted_rows, first_id)
    ]
    return parse_records(
        split_files(listing_df.sparkSession, csv_files, rules.max_record_bytes), rules
    )
