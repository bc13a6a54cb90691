"""Input data quality checks: nulls, duplicates and rows that the feature joins will drop."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from upliftspark.functions.content import text_key
from upliftspark.functions.numeric import flag, sum_where
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    project,
    struct,
    with_columns,
)
from upliftspark.runtime import union_all


def get_dedup_keys(df: DataFrame) -> list[str]:
    """Return grouping keys that identify duplicate rows without shuffling long strings."""
    string_columns = [f"`{name}`" for name, dtype in df.dtypes if dtype == "string"]
    other_columns = [f"`{name}`" for name, dtype in df.dtypes if dtype != "string"]
    return (
        [*other_columns, f"{text_key(string_columns)} AS text_key"]
        if string_columns
        else other_columns
    )


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, columns, null values and duplicates in a single scan of each table.

    The first occurrence of a row is not counted as a duplicate.
    """

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(
            flag(f"`{column}` IS NULL") for column in df.columns
        )
        return aggregate(
            aggregate(
                df,
                *get_dedup_keys(df),
                f"{null_count_expr} AS null_cells",
                copies="count(*)",
            ),
            table_name=literal(name),
            row_count=sum_where("copies"),
            column_count=literal(len(df.columns)),
            null_values=sum_where("null_cells * copies"),
            duplicate_rows=sum_where("copies - 1"),
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column containing nulls. Empty strings and text like ``NA`` are not null."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        column_profiles = array(
            struct(
                table_name=literal(name),
                column_name=literal(column),
                null_count=f"count(*) - count(`{column}`)",
                row_count="count(*)",
            )
            for column in df.columns
        )
        return aggregate(df, profile=column_profiles)

    counts = union_all(count_nulls(name, df) for name, df in tables.items())
    with_nulls = counts.selectExpr("inline(profile)").filter("null_count > 0")
    return with_columns(with_nulls, null_share="null_count / row_count")


def roster_coverage(roster: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """For each log, count rows with no matching roster member and roster members with no rows.

    Ids from the roster and all logs are unioned and aggregated together to avoid joins.
    """
    member_ids = union_all(
        project(df, "member_id", source=literal(index))
        for index, df in enumerate([roster, *logs.values()])
    )
    count_exprs = {
        f"rows_{index}": f"count_if(source = {index})"
        for index in range(1, len(logs) + 1)
    }
    member_counts = aggregate(
        member_ids, "member_id", listed="bool_or(source = 0)", **count_exprs
    )
    is_off_roster = "NOT listed AND member_id IS NOT NULL"
    report = array(
        struct(
            log_name=literal(name),
            row_count=sum_where(count_column),
            null_id_rows=sum_where(count_column, "member_id IS NULL"),
            off_roster_rows=sum_where(count_column, is_off_roster),
            matched_rows=sum_where(count_column, "listed"),
            off_roster_members=f"count_if({is_off_roster} AND {count_column} > 0)",
            covered_members=f"count_if(listed AND {count_column} > 0)",
            silent_members=f"count_if(listed AND {count_column} = 0)",
        )
        for name, count_column in zip(logs, count_exprs, strict=True)
    )
    return aggregate(member_counts, report=report).selectExpr("inline(report)")
