"""Tests that incrementally updated tables match a full recomputation."""

from datetime import date, datetime

import pytest

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_scanned_files,
    get_query_plan,
)
from tests.samples import make_deliveries_df, make_source_df
from upliftspark.config import FeatureRules
from upliftspark.errors import InputError
from upliftspark.plans import incremental
from upliftspark.queries import features_sql
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.schemas import LABELLED_INPUTS, SCORING_INPUTS
from upliftspark.sources.store import Store, Table
from upliftspark.sources.tables import read_input


def test_daily_sessions_merge_labels_rows_by_change_type(spark, folder):
    first_batch = [
        (1, "2025-07-01 09:00"),
        (1, "2025-07-02 09:00"),
        (2, "2025-07-02 09:00"),
        (1, None),
    ]
    second_batch = [
        (1, "2025-07-02 18:00"),
        (1, "2025-07-02 18:00"),
        (3, "2025-07-02 18:00"),
    ]
    applied = [
        incremental.merge_daily_sessions(
            make_source_df(spark, LABELLED_INPUTS.app_usage, rows), batch_id, folder
        )
        for rows, batch_id in (
            (first_batch, "morning"),
            (second_batch, "evening"),
            (second_batch, "evening"),
        )
    ]
    assert applied == [True, True, False]
    Store(spark, folder).compact()
    assert_same_rows(
        incremental.stored_daily_sessions(spark, folder),
        [
            (1, date(2025, 7, 1), 1, "kept"),
            (1, date(2025, 7, 2), 3, "updated"),
            (2, date(2025, 7, 2), 1, "kept"),
            (3, date(2025, 7, 2), 1, "inserted"),
        ],
    )


def test_incremental_claims_features_match_full_recomputation(spark, planted, folder):
    claims_df = read_input(spark, planted, LABELLED_INPUTS.claims)
    for bucket in (2, 0, 1, 0):
        batch_df = claims_df.filter(f"pmod(hash(diagnosis_date), 3) = {bucket}")
        incremental.upsert_claims_features(batch_df, f"part-{bucket}", folder)
    stored_df = incremental.stored_claims_features(spark, folder)
    assert_matches_sql(
        stored_df.drop("last_change"), planted, features_sql.CLAIMS_FEATURES
    )
    assert {row.last_change for row in stored_df.collect()} == {
        "kept",
        "inserted",
        "updated",
    }


def test_small_batch_prunes_rollup_files_and_filters_before_aggregating(
    spark, planted, folder, configure, lookups
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    incremental.upsert_claims_features(
        read_input(spark, planted, LABELLED_INPUTS.claims), "all", folder
    )
    single_claim_df = make_source_df(
        spark, LABELLED_INPUTS.claims, [(2**40 + 7, "2025-07-01", "I10")]
    )
    incremental.upsert_claims_features(single_claim_df, "one", folder)

    lookup_df, full_table_df = lookups[-1]
    assert (
        0
        < len(get_scanned_files(lookup_df))
        < len(get_scanned_files(full_table_df)) / 10
    )
    plan_above_join, plan_below_join = get_query_plan(lookup_df).split("LeftSemi")
    assert "Aggregate" in plan_above_join and "Aggregate" not in plan_below_join


def test_upsert_rejects_incompatible_store_layout(spark, folder):
    claims_df = make_source_df(
        spark, LABELLED_INPUTS.claims, [(1, "2025-07-01", "I10")]
    )
    store = Store(spark, folder)
    store.append(Table(incremental.DIAGNOSES.name), claims_df)
    store.commit()
    with pytest.raises(InputError, match="another layout"):
        incremental.upsert_claims_features(claims_df, "next", folder)


def test_later_observation_end_updates_recency_for_members_without_new_claims(
    spark, folder
):
    for member_id, end_date in ((1, date(2025, 7, 14)), (2, date(2025, 8, 14))):
        claims_df = make_source_df(
            spark, LABELLED_INPUTS.claims, [(member_id, str(end_date), "I10")]
        )
        incremental.upsert_claims_features(
            claims_df, str(end_date), folder, FeatureRules(end_date)
        )
    stored_df = incremental.stored_claims_features(spark, folder)
    assert_same_rows(
        stored_df.select("member_id", "days_since_recent_diagnosis", "last_change"),
        [(1, 31, "updated"), (2, 0, "inserted")],
    )


@pytest.mark.parametrize("batches", [[[1], [2, 3], [3]], [[3, 1], [1, 2], [2]]])
def test_roster_upsert_is_order_independent_for_overlapping_batches(
    spark, folder, batches
):
    files = {
        1: "member_id,signup_date\n7,2025-03-01\n8,2025-03-01\n,2025-03-01\n",
        2: "signup_date,member_id\n2025-01-01,7\nNA,7\n2025-01-02,7\nyesterday,9\n",
        3: "member_id,signup_date\n8,\n",
    }
    applied = [
        incremental.upsert_roster(
            make_deliveries_df(
                spark,
                [(file_id, SCORING_INPUTS.roster, files[file_id]) for file_id in batch],
            ),
            folder,
        )
        for batch in batches
    ]
    assert applied == [True, True, False]
    assert_same_rows(
        incremental.stored_roster(spark, folder),
        [(7, datetime(2025, 1, 2), 1, 2, 4), (8, None, 1, 3, 2)],
    )
    quarantine_df = Store(spark, folder).read(incremental.QUARANTINE)
    assert_same_rows(quarantine_df.select("file_id", "record"), [(2, "yesterday,9")])


def test_deduplication_shuffles_csv_text_only_for_duplicate_files(spark, folder):
    files = [
        (file_id, SCORING_INPUTS.roster, f"text {file_id}") for file_id in (1, 2, 2, 3)
    ]
    new_deliveries_df = incremental.filter_new_deliveries(
        make_deliveries_df(spark, files),
        Store(spark, folder),
        incremental.APPLIED_FILES,
    )
    assert sorted(row.csv_text for row in new_deliveries_df.collect()) == [
        "text 1",
        "text 2",
        "text 3",
    ]
    unique_plan, duplicate_plan = get_query_plan(new_deliveries_df).split(
        "Exchange hashpartitioning", 1
    )
    assert "LeftAnti" in unique_plan and "LeftSemi" in duplicate_plan


def test_outreach_list_refresh_records_changes_once(spark, folder):
    old_rows = [(7, 1), (8, 2)]
    new_rows = [(9, 1), (7, 2)]
    changes = [
        incremental.refresh_outreach_list(
            create_small_dataframe(spark, rows, "member_id long, rank long"), folder
        )
        for rows in (old_rows, new_rows, new_rows)
    ]
    expected = [(7, 1, 2, "kept"), (8, 2, None, "dropped"), (9, None, 1, "added")]
    assert_same_rows(changes[1], expected)
    assert_same_rows(changes[2], [(7, 2, 2, "kept"), (9, 1, 1, "kept")])
    assert_same_rows(incremental.stored_outreach_list(spark, folder), new_rows)

    store = Store(spark, folder)
    assert store.version == 2
    assert_same_rows(
        store.read(incremental.LIST_CHANGES, [2]).drop("version"), expected
    )
