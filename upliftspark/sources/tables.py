"""Parquet table I/O. A data folder holds one ``NAME.parquet`` file or folder per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from upliftspark.errors import InputError
from upliftspark.runtime import map_concurrently, new_scratch_path
from upliftspark.sources import files
from upliftspark.sources.schemas import InputSpec, PopulationInputs, Population, to_ddl


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.require_path(spark, get_table_path(folder, name)))


def read_declared_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the declared columns of a Parquet table, resolving them and nested fields by name.

    Passing the schema to the reader would fill missing columns with nulls, so it is validated here.
    """
    df = spark.read.parquet(files.require_path(spark, path))
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"{path} lacks the columns {missing}")
    return df.to(StructType.fromDDL(to_ddl(columns)))


def read_input(spark: SparkSession, folder: str, source: InputSpec) -> DataFrame:
    return read_declared_columns(
        spark, get_table_path(folder, source.table), source.columns
    )


def read_inputs(
    spark: SparkSession, folder: str, sources: Sequence[InputSpec]
) -> list[DataFrame]:
    """Read multiple inputs, listing and validating their files concurrently."""
    return map_concurrently(
        spark, lambda source: read_input(spark, folder, source), sources
    )


def read_population(
    spark: SparkSession, folder: str, inputs: PopulationInputs
) -> Population:
    return Population(*read_inputs(spark, folder, inputs))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    path = get_table_path(folder, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared scratch folder and read it back.

    Unlike a checkpoint, a table supports column pruning and gives the planner accurate size
    statistics, so Spark broadcasts it in a join only if it is small.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, name), name)
