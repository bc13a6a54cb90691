"""Helpers for SQL literals, and for projections and aggregations defined as ``name="SQL"``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

Constant = str | float | int | date | None


def literal(value: Constant) -> str:
    """Format ``value`` as a SQL literal. Floats get a ``D`` suffix to avoid parsing as decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value:%Y-%m-%d}'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def is_in(expression: str, values: Iterable[Constant]) -> str:
    literals = ", ".join(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "FALSE"


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. Each expression may reference new columns defined before it."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the computed ``columns``."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def aggregate(rows: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. Without keys the result is exactly one row."""
    agg_exprs = (expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    return rows.groupBy(*map(expr, keys)).agg(*agg_exprs)
