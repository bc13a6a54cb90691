"""Helpers for comparing results against DuckDB queries and expected rows."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_scanned_files(df: DataFrame) -> set[str]:
    """Return the files scanned by the physical plan after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scanned_files = set()
    for scan in map(leaves.apply, range(leaves.size())):
        if scan.getClass().getSimpleName() == "FileSourceScanExec":
            partitions = scan.inputRDD().partitions()
            scanned_files |= {
                file.urlEncodedPath() for part in partitions for file in part.files()
            }
    return scanned_files


def run_sql(sf_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET threads = 4")
        for path in Path(sf_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert_same_rows(_table_to_rows(actual), _table_to_rows(expected))


def assert_documented_columns(name: str, result_df: DataFrame) -> None:
    """Assert that column names, order and types match the schema in ``docs/results.md``."""
    markdown = (Path(__file__).parents[1] / "docs" / "results.md").read_text()
    section = markdown.split(f"## {name}\n")[1].partition("##")[0]
    assert result_df.dtypes == [tuple(column.split()) for column in section.split(",")]


def assert_matches_sql(result_df: DataFrame, sf_dir: str, sql: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sf_dir, sql))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, tolerating floating-point summation error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: Sequence) -> list[tuple]:
    return [(v is not None, round(v, 7) if isinstance(v, float) else v) for v in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
