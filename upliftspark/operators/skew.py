"""Join helpers for skewed keys and for joining a small batch to a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from upliftspark.functions.sql import is_in, project, with_columns

HOT_MEMBER_SHARE = 0.001


def find_frequent_members(log_df: DataFrame, min_share: float) -> list[int]:
    """Return up to ``1 / min_share`` ids, including all with more than ``min_share`` of the rows.

    Runs in one pass with a fixed-size sketch per task. The result may contain false positives.
    """
    return (
        log_df.filter("member_id IS NOT NULL")
        .freqItems(["member_id"], min_share)
        .first()[0]
    )


def skew_join(
    df: DataFrame, frequent: DataFrame, rare: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to a lookup table that the caller has split by key frequency.

    ``frequent`` must be of bounded size. It is broadcast, so rows with a hot key are not shuffled.
    Only the remaining rows are shuffled for the join with ``rare``.
    """
    keys = list(keys)
    frequent = broadcast(frequent)
    return df.join(frequent, keys).unionByName(
        df.join(frequent, keys, "anti").join(rare, keys)
    )


def semi_join_members(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter a large per-member table to the members in ``batch_df``.

    An outer join from the batch would shuffle the whole table regardless of batch size. A semi
    join only scans the table when the batch is small enough for Spark to broadcast.
    """
    return df.join(batch_df, "member_id", "semi")


def with_roster_flag(log_df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``on_roster`` to every log row. ``log_df`` is read repeatedly, so it should be cached.

    Hot keys (shared accounts) and null ids would each land in a single task of a shuffle join, so
    those rows are broadcast-joined to the few roster rows that can match them.
    """
    is_frequent = is_in("member_id", find_frequent_members(log_df, HOT_MEMBER_SHARE))
    roster_flags = project(roster, "member_id", on_roster="TRUE")
    skewed_df = log_df.filter(f"member_id IS NULL OR {is_frequent}")
    remaining_df = log_df.filter(f"member_id IS NOT NULL AND NOT {is_frequent}")
    skewed_df = skewed_df.join(
        broadcast(roster_flags.filter(is_frequent)), "member_id", "left"
    )
    remaining_df = remaining_df.join(
        semi_join_members(roster_flags, remaining_df), "member_id", "left"
    )
    return with_columns(
        skewed_df.unionByName(remaining_df), on_roster="on_roster IS NOT NULL"
    )
