"""Tests that run publishing and table commits are atomic and never delete files."""

from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, get_scanned_files
from upliftspark.errors import InputError
from upliftspark.runtime import create_small_dataframe
from upliftspark.sources.ledger import CommitLog
from upliftspark.sources.runs import current_run, publish, list_stale_runs
from upliftspark.sources.store import Store, Table, apply_stream_batch

MONDAY = date(2025, 7, 7)
TUESDAY = date(2025, 7, 8)
COUNTS = Table("counts", "day", ("member_id", "day"), {"visits": "sum(visits)"})


def counts(spark, *records):
    return create_small_dataframe(
        spark, records, "member_id bigint, day date, visits bigint"
    )


def upsert(store, rows):
    store.upsert(COUNTS, rows)


def test_commit_log_reads_latest_entry_and_rejects_concurrent_writer(spark, folder):
    for version in range(10):
        commit_log = CommitLog(spark, folder)
        assert (commit_log.version, commit_log.entry.get("n", 0)) == (version, version)
        commit_log.add({"n": version + 1})
    concurrent_log = CommitLog(spark, folder)
    commit_log.add({})
    with pytest.raises(FileExistsError):
        concurrent_log.add({})


def test_publish_replaces_current_run_only_on_success(spark, folder):
    with publish(spark, folder) as first_run:
        first_run.write_table("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), publish(spark, folder) as interrupted_run:
        interrupted_run.write_table("numbers", spark.range(2))
        raise KeyboardInterrupt
    assert current_run(spark, folder) == first_run

    with publish(spark, folder) as second_run:
        second_run.write_table("numbers", spark.range(3))
        assert list_stale_runs(spark, folder) == []
    assert current_run(spark, folder).read_table("numbers").count() == 3
    assert list_stale_runs(spark, folder) == [first_run.folder, interrupted_run.folder]
    assert first_run.read_table("numbers").count() == 1


def test_upsert_merges_by_key_without_rewriting_other_partitions(spark, folder):
    apply_stream_batch(
        counts(spark, (1, MONDAY, 1), (1, TUESDAY, 1), (None, None, 1)),
        folder,
        upsert,
        "a",
    )
    monday_files = get_scanned_files(Store(spark, folder).read(COUNTS, [MONDAY]))
    for batch_id in "bc":
        batch_df = counts(
            spark, (1, TUESDAY, 2), (1, TUESDAY, 3), (2, TUESDAY, 1), (None, None, 1)
        )
        assert apply_stream_batch(batch_df, folder, upsert, batch_id)
        assert not apply_stream_batch(batch_df, folder, upsert, batch_id)

    store = Store(spark, folder)
    expected = [(1, MONDAY, 1), (1, TUESDAY, 11), (2, TUESDAY, 2), (None, None, 3)]
    assert_same_rows(store.read(COUNTS), expected)
    assert (
        get_scanned_files(store.read(COUNTS, [MONDAY])) == monday_files
        and len(monday_files) == 1
    )
    assert store.stale_batches() == []
    assert sorted(CommitLog(spark, folder).entry) == [
        "applied",
        "batches",
        "settings",
        "version",
    ]


def test_compaction_merges_batches_and_preserves_rows_and_idempotency(spark, folder):
    tables = [COUNTS, Table("journal"), Table("latest", "day", is_snapshot=True)]

    def upsert_all_tables(store, rows):
        for table in tables:
            store.upsert(table, rows)

    for batch_id in range(3):
        apply_stream_batch(
            counts(spark, (1, MONDAY, 1), (batch_id, None, 1)),
            folder,
            upsert_all_tables,
            "s",
            batch_id,
        )
    rows_before = [Store(spark, folder).read(table).collect() for table in tables]
    assert list(map(len, rows_before)) == [4, 6, 2]
    Store(spark, folder).compact()

    store = Store(spark, folder)
    stale_paths = store.stale_batches()
    assert (store.version, len(stale_paths)) == (3, 9) and all(
        Path(path).is_dir() for path in stale_paths
    )
    for table, rows in zip(tables, rows_before, strict=True):
        assert_same_rows(store.read(table), rows)
        assert len(store.folders(table)) == 1
        assert not any(
            path in file
            for path in stale_paths
            for file in store.read(table).inputFiles()
        )

    assert not apply_stream_batch(
        counts(spark, (1, MONDAY, 1)), folder, upsert_all_tables, "s", 2
    )
    assert apply_stream_batch(
        counts(spark, (1, MONDAY, 1)), folder, upsert_all_tables, "s", 3
    )
    assert_same_rows(Store(spark, folder).read(COUNTS, [MONDAY]), [(1, MONDAY, 4)])


def test_failed_batch_leaves_tables_unchanged_and_can_be_retried(spark, folder):
    journal = Table("journal")

    def write_both_tables(store, rows):
        store.append(journal, rows)
        store.upsert(COUNTS, rows)

    def write_then_fail(store, rows):
        write_both_tables(store, rows)
        raise KeyboardInterrupt

    batch_df = counts(spark, (1, MONDAY, 1))
    apply_stream_batch(batch_df, folder, write_both_tables, "stream", 0)
    with pytest.raises(KeyboardInterrupt):
        apply_stream_batch(batch_df, folder, write_then_fail, "stream", 1)
    assert_same_rows(Store(spark, folder).read(COUNTS), [(1, MONDAY, 1)])

    assert apply_stream_batch(batch_df, folder, write_both_tables, "stream", 1)
    assert not apply_stream_batch(batch_df, folder, write_both_tables, "stream", 0)
    assert_same_rows(Store(spark, folder).read(COUNTS), [(1, MONDAY, 2)])
    assert Store(spark, folder).read(journal).count() == 2


def test_empty_batch_creates_empty_table(spark, folder):
    with pytest.raises(InputError, match="no table counts"):
        Store(spark, folder).read(COUNTS)
    apply_stream_batch(counts(spark), folder, upsert, "nothing")
    stored_df = Store(spark, folder).read(COUNTS)
    assert (stored_df.columns, stored_df.count()) == (["member_id", "day", "visits"], 0)
