"""Queries for ingesting CSV files and checking input data quality before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftspark.operators import quality
from upliftspark.plans.audit import audit_deliveries
from upliftspark.plans.ingest import load_csv, open_inputs
from upliftspark.queries.common import resolve_output_dir
from upliftspark.runtime import union_all
from upliftspark.sources.csv_folders import read_csv_records
from upliftspark.sources.csv_records import as_records, count_rejected_values
from upliftspark.sources.runs import publish
from upliftspark.sources.schemas import (
    ALL_INPUTS,
    LABELLED_INPUTS,
    SCORING_INPUTS,
    PopulationInputs,
)


def _load_csv_inputs(
    spark: SparkSession, data_dir: str, inputs: PopulationInputs, output: str | None
) -> DataFrame:
    with publish(spark, resolve_output_dir(spark, output)) as run:
        return union_all(map(as_records, load_csv(data_dir, inputs, run), inputs))


def _read_all_tables(
    spark: SparkSession, data_dir: str, as_delivered: bool
) -> dict[str, DataFrame]:
    tables = open_inputs(spark, data_dir, ALL_INPUTS, as_delivered=as_delivered)
    return {spec.table: df for spec, df in zip(ALL_INPUTS, tables, strict=True)}


def load_training_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the four training CSV inputs into typed tables and return the valid records."""
    return _load_csv_inputs(spark, data_dir, LABELLED_INPUTS, output)


def load_scoring_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the four scoring CSV inputs into typed tables and return the valid records."""
    return _load_csv_inputs(spark, data_dir, SCORING_INPUTS, output).drop(
        "churn", "outreach"
    )


def csv_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable values in each CSV file, for reporting back to the data provider."""
    return count_rejected_values(read_csv_records(spark, data_dir, ALL_INPUTS))


def csv_delivery_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit each CSV file for rejected records, nulls, duplicates and unknown members."""
    with publish(spark, resolve_output_dir(spark, output)) as run:
        return audit_deliveries(read_csv_records(spark, data_dir, ALL_INPUTS), run)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, column, null and duplicate counts for each of the eight inputs."""
    return quality.quality_report(_read_all_tables(spark, data_dir, as_delivered=True))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count of each input column that contains nulls."""
    return quality.null_profile(_read_all_tables(spark, data_dir, as_delivered=True))


def roster_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and the members zero-filled by the feature joins, per log."""
    tables = _read_all_tables(spark, data_dir, as_delivered=False)
    return union_all(
        quality.roster_coverage(
            tables[roster.table], {s.table: tables[s.table] for s in logs}
        )
        for roster, *logs in (LABELLED_INPUTS, SCORING_INPUTS)
    )
