"""Ingestion of a population's inputs from tables or CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import DEFAULT_CSV, CsvRules
from upliftspark.errors import InputError
from upliftspark.functions.sql import aggregate, literal
from upliftspark.runtime import cached, run_concurrently, new_scratch_path, union_all
from upliftspark.sources import csv_records, files
from upliftspark.sources.csv_folders import CsvInputs, get_csv_paths, read_csv_records
from upliftspark.sources.runs import Run, publish
from upliftspark.sources.schemas import (
    ALL_INPUTS,
    LABELLED_INPUTS,
    SCORING_INPUTS,
    InputSpec,
    PopulationInputs,
    Population,
    get_inputs_by_name,
)
from upliftspark.sources.tables import read_inputs, get_table_path

InputFormat = Literal["auto", "tables", "csv"]


def _is_csv(
    spark: SparkSession,
    folder: str,
    inputs: Sequence[InputSpec],
    input_format: InputFormat,
) -> bool:
    if input_format != "auto":
        return input_format == "csv"
    if any(
        files.exists(spark, get_table_path(folder, source.table))
        for source in ALL_INPUTS
    ):
        return False
    return any(
        files.exists(spark, path) for path in get_csv_paths(spark, folder, inputs)
    )


def input_paths(
    spark: SparkSession,
    folder: str,
    inputs: PopulationInputs,
    input_format: InputFormat = "auto",
) -> list[str]:
    """Return the paths that ``open_population`` reads, raising an error if any is missing."""
    if _is_csv(spark, folder, inputs, input_format):
        paths = get_csv_paths(spark, folder, inputs)
    else:
        paths = [get_table_path(folder, source.table) for source in inputs]
    return [files.require_path(spark, path) for path in paths]


def load_csv(folder: str, inputs: Sequence[InputSpec], run: Run) -> list[DataFrame]:
    """Load a data folder's CSV deliveries into typed tables using ``store_records``."""
    return store_records(read_csv_records(run.spark, folder, inputs), inputs, run)


def load_exports(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_folder: str,
    rules: CsvRules = DEFAULT_CSV,
) -> DataFrame:
    """Publish CSV exports as typed tables and return the valid records, tagged by ``input_name``.

    ``paths`` maps each input's table name to a file or a folder of files, plain or compressed.
    A population may be omitted entirely, but otherwise all of its inputs are required.
    """
    provided = get_inputs_by_name(paths)
    populations = [
        group
        for group in (LABELLED_INPUTS, SCORING_INPUTS)
        if any(s in provided for s in group)
    ]
    inputs = [source for group in populations or [ALL_INPUTS] for source in group]
    if missing := [source.table for source in inputs if source not in provided]:
        raise InputError(f"Missing input: no path for {missing}")

    with publish(spark, output_folder) as run:
        tables = store_records(CsvInputs(paths, rules).read(spark, inputs), inputs, run)
    return union_all(
        csv_records.as_records(table, source).selectExpr(
            f"{literal(source.table)} AS input_name", *csv_records.RECORD_COLUMNS
        )
        for table, source in zip(tables, inputs, strict=True)
    )


def store_records(
    records: DataFrame, inputs: Sequence[InputSpec], run: Run
) -> list[DataFrame]:
    """Write each input's valid records to a typed table in ``run`` and return those tables.

    Invalid records are quarantined, and both valid and invalid counts are reported. The CSV text
    is parsed only once. Raises ``InputError`` before writing any table if an input has no file or
    a file is missing a column.
    """
    name = inputs.name if isinstance(inputs, PopulationInputs) else "chosen"
    with cached(records) as parsed:
        counts_df = csv_records.count_records(parsed, "file_name")
        counts = run.report(f"{name}_csv_records", counts_df)
        missing_files = {source.file_name for source in inputs} - {
            row.file_name for row in counts
        }
        if missing_files:
            raise InputError(f"Missing input: no file of {sorted(missing_files)}")
        if any(row.incomplete_files for row in counts):
            file = parsed.filter("status = 'header' AND problem IS NOT NULL").first()
            raise InputError(
                f"File {file.file_id} of {file.file_name} has {file.problem}"
            )

        tables = {
            source.table: csv_records.get_valid_records(parsed, source)
            for source in inputs
        }
        tables[f"quarantine/{name}"] = csv_records.get_rejected_records(parsed)
        writes = (partial(run.write_table, *table) for table in tables.items())
        return run_concurrently(run.spark, *writes)[: len(inputs)]


def open_inputs(
    spark: SparkSession,
    folder: str,
    inputs: Sequence[InputSpec],
    input_format: InputFormat = "auto",
    run: Run | None = None,
    as_delivered: bool = False,
) -> list[DataFrame]:
    """Read inputs with their declared schemas, from tables or from CSV.

    ``auto`` selects CSV only if the folder contains none of the input tables. CSV is first staged
    in ``run``, or in the shared scratch folder if no run is given. CSV rosters are deduplicated to
    the latest record per member unless ``as_delivered`` is set.
    """
    if not _is_csv(spark, folder, inputs, input_format):
        return read_inputs(spark, folder, inputs)
    loaded = load_csv(folder, inputs, run or Run(spark, new_scratch_path(spark, "csv")))
    rosters = () if as_delivered else (LABELLED_INPUTS.roster, SCORING_INPUTS.roster)
    return [
        (
            csv_records.deduplicate_roster(records)
            if source in rosters
            else records.drop("file_id")
        )
        for source, records in zip(inputs, loaded, strict=True)
    ]


def open_population(
    folder: str, inputs: PopulationInputs, run: Run, input_format: InputFormat = "auto"
) -> Population:
    """Read a job's inputs with ``open_inputs`` and return them as a ``Population``."""
    return Population(*open_inputs(run.spark, folder, inputs, input_format, run))


def report_row_counts(
    population: Population, inputs: PopulationInputs, run: Run
) -> None:
    counts = (
        aggregate(table, table_name=literal(source.table), row_count="count(*)")
        for table, source in zip(population, inputs, strict=True)
    )
    run.report(f"{inputs.name}_input_rows", union_all(counts))
