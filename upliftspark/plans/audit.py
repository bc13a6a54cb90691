"""Trace data quality issues in CSV deliveries to their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.functions.numeric import flag, sum_where
from upliftspark.functions.sql import aggregate, literal, is_in, project, with_columns
from upliftspark.operators.quality import get_dedup_keys
from upliftspark.runtime import cached, union_all
from upliftspark.sources.csv_records import RECORD_COLUMNS, get_valid_records
from upliftspark.sources.runs import Run
from upliftspark.sources.schemas import (
    ALL_INPUTS,
    LABELLED_INPUTS,
    SCORING_INPUTS,
    InputSpec,
)

_FILE_KEYS = ("file_id", "file_name")
_COLUMN_COUNT_CASES = " ".join(
    f"WHEN {literal(spec.file_name)} THEN {len(spec.columns)}" for spec in ALL_INPUTS
)
_COLUMN_COUNT = f"CASE file_name {_COLUMN_COUNT_CASES} END"


def audit_deliveries(records: DataFrame, run: Run) -> DataFrame:
    """Return per-file quality metrics for ``records`` and report totals per input and column.

    Among identical records, one in the earliest file is the original. The rest are duplicates, and
    also count as resent if they are in a different file. Records are pre-aggregated per file before
    comparison, so a heavily repeated record or member contributes only one row per file.
    """
    with cached(records) as parsed_df:
        valid_df = parsed_df.filter("status = 'good'")
        non_null_count = " + ".join(
            flag(f"{column} IS NOT NULL") for column in RECORD_COLUMNS
        )
        counts = aggregate(
            parsed_df,
            *_FILE_KEYS,
            loaded="count_if(status = 'good')",
            rejected="count_if(status = 'bad')",
            nulls=sum_where(f"{_COLUMN_COUNT} - ({non_null_count})", "status = 'good'"),
        )
        for extra_counts in (
            _count_first_occurrences(valid_df),
            _count_unmatched_records(valid_df),
        ):
            counts = counts.join(extra_counts, "file_id", "left")
        file_metrics = project(
            counts,
            *_FILE_KEYS,
            loaded_rows="loaded",
            rejected_rows="rejected",
            null_values="nulls",
            duplicate_rows="loaded - nvl(originals, 0)",
            resent_rows="loaded - nvl(with_own_copies, 0)",
            off_roster_rows="nvl(strangers, 0)",
        )
        file_metrics = run.write_table("files", file_metrics)
        run.report(
            "null_counts",
            union_all(_count_nulls(parsed_df, spec) for spec in ALL_INPUTS),
        )
    input_metrics = aggregate(
        file_metrics,
        "file_name",
        row_count="sum(loaded_rows)",
        column_count=_COLUMN_COUNT,
        duplicate_rows="sum(duplicate_rows)",
    )
    run.report("inputs", input_metrics)
    return file_metrics


def _count_first_occurrences(valid_df: DataFrame) -> DataFrame:
    dedup_keys = ", ".join(
        get_dedup_keys(valid_df.select("file_name", *RECORD_COLUMNS))
    )
    record_counts = aggregate(
        valid_df, f"struct({dedup_keys}) AS record", "file_id", copies="count(*)"
    )
    first_occurrences = aggregate(
        record_counts, "record", first="min(struct(file_id, copies))"
    ).select("first.*")
    return aggregate(
        first_occurrences,
        "file_id",
        originals="count(*)",
        with_own_copies="sum(copies)",
    )


def _count_unmatched_records(valid_df: DataFrame) -> DataFrame:
    valid_df = valid_df.filter("member_id IS NOT NULL")
    valid_df = with_columns(valid_df, folder="substring_index(file_name, '/', 1)")
    rosters = valid_df.filter(
        is_in(
            "file_name", (s.roster.file_name for s in (LABELLED_INPUTS, SCORING_INPUTS))
        )
    )
    member_counts = aggregate(
        valid_df, "folder", "member_id", "file_id", records="count(*)"
    )
    unmatched_df = member_counts.join(rosters, ["folder", "member_id"], "anti")
    return aggregate(unmatched_df, "file_id", strangers="sum(records)")


def _count_nulls(parsed_df: DataFrame, spec: InputSpec) -> DataFrame:
    map_entries = ", ".join(
        f"{literal(name)}, count_if({name} IS NULL)" for name in spec.columns
    )
    return aggregate(
        get_valid_records(parsed_df, spec), counts=f"map({map_entries})"
    ).selectExpr(
        f"{literal(spec.file_name)} AS file_name",
        "explode(counts) AS (column_name, null_count)",
    )
