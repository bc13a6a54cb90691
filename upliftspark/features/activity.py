"""Recency and trend features, relative to an event log's first and last dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.functions.numeric import ratio_or_zero, sum_where
from upliftspark.functions.sql import aggregate, struct

_REFERENCE_DATE_AGGREGATES = {
    "first_date": "min(date)",
    "last_date": "max(date)",
    "window_days": "datediff(max(date), min(date)) + 1L",
    "first_week_end": "date_add(min(date), 6)",
    "last_7d_start": "date_sub(max(date), 6)",
}

# SQL aggregate: days from a member's last activity to the log's last date; 0 if no row has a date.
DAYS_SINCE_LAST_ACTIVITY = "coalesce(min(datediff(log.last_date, date)), 0L)"


def log_anchors(rollup: DataFrame) -> DataFrame:
    """Return one row with a daily rollup's date range and its first and last week boundaries."""
    return aggregate(rollup, **_REFERENCE_DATE_AGGREGATES)


def with_reference_dates(rollup: DataFrame) -> DataFrame:
    """Add the daily rollup's reference dates as the ``log`` struct this module's aggregates use.

    The dates come from a scalar subquery. Spark optimizes the rollup out of it and scans only the
    columns that determine the date range, so it never shuffles the log or reads page text.
    """
    return rollup.withColumn(
        "log", aggregate(rollup, log=struct(**_REFERENCE_DATE_AGGREGATES)).scalar()
    )


def last_week_total(count_column: str) -> str:
    """Return a SQL aggregate that sums ``count_column`` over the log's last seven days."""
    return sum_where(count_column, "date >= log.last_7d_start")


def trend(count_column: str) -> str:
    """Return a SQL aggregate dividing the total after the log's first week by that week's total."""
    return ratio_or_zero(
        sum_where(count_column, "date > log.first_week_end"),
        sum_where(count_column, "date <= log.first_week_end"),
    )
