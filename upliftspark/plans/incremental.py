"""Incremental updates to stored tables, without reprocessing earlier batches.

Updates are idempotent by a caller-supplied batch name. Replaying a batch is a no-op, and reusing
a name for different rows is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.app import daily_sessions
from upliftspark.features.claims import claims_features, diagnoses
from upliftspark.features.matrix import get_feature_groups
from upliftspark.functions.sql import aggregate, literal, project, with_columns
from upliftspark.runtime import cached, materialize, run_concurrently
from upliftspark.sources import csv_records
from upliftspark.sources.schemas import DELIVERY_COLUMNS, SCORING_INPUTS
from upliftspark.sources.store import (
    MEMBER_BUCKET_PARTITIONING,
    Store,
    Table,
    apply_named_batch,
)
from upliftspark.sources.tables import stored

# Track the first and last store version that wrote each row.
_VERSION_AGGREGATES = {
    "first_version": "min(first_version)",
    "last_version": "max(last_version)",
}

DAILY_SESSIONS = Table(
    "daily_sessions",
    partition_by="date",
    keys=("member_id", "date"),
    merge={"sessions": "sum(sessions)", **_VERSION_AGGREGATES},
)
DIAGNOSES = Table(
    "diagnoses",
    keys=("member_id", "icd_code"),
    merge={
        "claim_count": "sum(claim_count)",
        "first_diagnosis": "min(first_diagnosis)",
        "last_diagnosis": "max(last_diagnosis)",
    },
    **MEMBER_BUCKET_PARTITIONING,
)
ROSTER = Table(
    "roster",
    keys=("member_id",),
    merge={
        "signup_date": "max(struct(last_file_id, signup_date)).signup_date",
        "first_file_id": "min(first_file_id)",
        "last_file_id": "max(last_file_id)",
        "records": "sum(records)",
    },
)
APPLIED_FILES = Table("applied_files")
QUARANTINE = Table("quarantine")
OUTREACH_LIST = Table("outreach_list", is_snapshot=True)
LIST_CHANGES = Table("list_changes", partition_by="version")


def _with_version_columns(df: DataFrame, store: Store) -> DataFrame:
    return with_columns(
        df, **dict.fromkeys(_VERSION_AGGREGATES, literal(store.version + 1))
    )


def _read_with_last_change(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table with a ``last_change`` column holding the latest batch's change type.

    The column is derived on read, so unchanged rows never need to be rewritten.
    """
    store = Store(spark, folder)
    last_change = f"""
        CASE {store.version} WHEN first_version THEN 'inserted'
                             WHEN last_version THEN 'updated' ELSE 'kept' END"""
    return with_columns(store.read(table), last_change=last_change).drop(
        *_VERSION_AGGREGATES
    )


def merge_daily_sessions(app_usage: DataFrame, batch_name: str, folder: str) -> bool:
    """Merge an app usage batch into the daily counts without reading or rewriting stored days."""

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        store.upsert(
            DAILY_SESSIONS, _with_version_columns(daily_sessions(batch_df), store)
        )

    return apply_named_batch(app_usage, folder, merge_batch, batch_name)


def stored_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _read_with_last_change(spark, folder, DAILY_SESSIONS)


def _claims_features_table(rules: FeatureRules) -> Table:
    latest_exprs = {
        name: f"max_by({name}, last_version)"
        for name in get_feature_groups(rules)["claims"]
    }
    return Table(
        "claims_features", keys=("member_id",), merge=latest_exprs | _VERSION_AGGREGATES
    )


def upsert_claims_features(
    claims: DataFrame, batch_name: str, folder: str, rules: FeatureRules = DEFAULT_RULES
) -> bool:
    """Upsert features for the members in a batch of claims.

    Distinct diagnosis counts cannot be updated from the features alone, so the store also keeps a
    rollup by member and code. Only the batch's members are recomputed from it, unless the
    observation end or another rule has changed, which requires a full recompute.
    """

    def upsert_batch(store: Store, batch_df: DataFrame) -> None:
        batch_diagnoses = store.upsert(DIAGNOSES, diagnoses(batch_df))
        if store.change_settings(rules):
            affected = store.read(DIAGNOSES)
        else:
            affected = store.look_up(DIAGNOSES, batch_diagnoses, "member_id")
        features = _with_version_columns(claims_features(affected, rules), store)
        store.upsert(_claims_features_table(rules), features)

    return apply_named_batch(claims, folder, upsert_batch, batch_name)


def stored_claims_features(
    spark: SparkSession, folder: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    return _read_with_last_change(spark, folder, _claims_features_table(rules))


def filter_new_deliveries(
    deliveries: DataFrame, store: Store, loaded_files: Table
) -> DataFrame:
    """Deduplicate deliveries by ``file_id`` and drop those already in ``loaded_files``.

    IDs are compared first, so file contents are shuffled only for duplicates.
    """
    ids = project(deliveries, "file_id", is_loaded="FALSE")
    if store.has_table(loaded_files):
        ids = ids.union(project(store.read(loaded_files), "file_id", is_loaded="TRUE"))
    counts = aggregate(ids, "file_id", times="count(*)", is_loaded="any(is_loaded)")
    duplicate_ids = stored(counts.filter("times > 1"), "repeated_files")
    duplicates = deliveries.join(
        duplicate_ids.filter("NOT is_loaded"), "file_id", "semi"
    )
    deduplicated = aggregate(
        duplicates, "file_id", file="min(struct(file_name, csv_text))"
    )
    unique = deliveries.join(duplicate_ids, "file_id", "anti").select(*DELIVERY_COLUMNS)
    return unique.union(deduplicated.select("file_id", "file.*"))


def upsert_roster(deliveries: DataFrame, folder: str) -> bool:
    """Upsert new CSV deliveries of the scoring roster and return whether a commit was made.

    Files are tracked individually, so batches may overlap and arrive out of order. The signup date
    comes from the member's latest file, even if it is null. Invalid records are quarantined.
    """
    store = Store(deliveries.sparkSession, folder)
    deliveries = deliveries.filter(
        f"file_name = {literal(SCORING_INPUTS.roster.file_name)}"
    )
    deliveries = filter_new_deliveries(deliveries, store, APPLIED_FILES)
    with cached(
        csv_records.parse_deliveries(deliveries, [SCORING_INPUTS.roster])
    ) as parsed:
        if store.has_table(ROSTER) and parsed.isEmpty():
            return False
        members = project(
            csv_records.get_valid_records(parsed, SCORING_INPUTS.roster).filter(
                "member_id IS NOT NULL"
            ),
            "member_id",
            "signup_date",
            first_file_id="file_id",
            last_file_id="file_id",
            records="1L",
        )
        run_concurrently(
            store.spark,
            lambda: store.upsert(ROSTER, members),
            lambda: store.append(QUARANTINE, csv_records.get_rejected_records(parsed)),
            lambda: store.append(
                APPLIED_FILES, csv_records.count_records(parsed, "file_id")
            ),
        )
    store.commit()
    return True


def stored_roster(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read(ROSTER)


def refresh_outreach_list(new_list: DataFrame, folder: str) -> DataFrame:
    """Replace the stored list with ``new_list`` and return the added, kept and dropped members.

    The list and its changes are committed together. If no row differs, nothing is written.
    """
    store = Store(new_list.sparkSession, folder)
    exists = store.has_table(OUTREACH_LIST)
    old_list = store.read(OUTREACH_LIST) if exists else new_list.limit(0)
    joined = materialize(
        project(old_list, "member_id", old="struct(*)").join(
            project(new_list, "member_id", new="struct(*)"), "member_id", "full"
        )
    )
    changes = project(
        joined,
        "member_id",
        old_rank="old.rank",
        new_rank="new.rank",
        status="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'kept' END",
    )
    if not (exists and joined.filter("old IS DISTINCT FROM new").isEmpty()):
        store.append(OUTREACH_LIST, joined.filter("new IS NOT NULL").select("new.*"))
        store.append(
            LIST_CHANGES, with_columns(changes, version=literal(store.version + 1))
        )
        store.commit()
    return changes


def stored_outreach_list(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read(OUTREACH_LIST)
