"""Tests that streaming results match batch results despite out-of-order data, restarts and replays."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_scanned_files,
    run_sql,
)
from tests.samples import END, write_parquet
from upliftspark.config import FeatureRules
from upliftspark.models.loading import load_model
from upliftspark.queries import features_sql, targeting_sql
from upliftspark.sources.schemas import (
    ALL_INPUTS,
    DELIVERY_COLUMNS,
    LABELLED_INPUTS,
    SCORING_INPUTS,
)
from upliftspark.sources.store import Store
from upliftspark.sources.tables import read_input
from upliftspark.streaming import csv_ingest, engagement, quality, reading, scoring
from upliftspark.streaming.connectors import stream_deliveries, stream_input


def run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def live(spark, landing):
    return lambda source: stream_input(spark, landing, source, max_files=1)


@pytest.fixture
def run_with_a_crash(monkeypatch) -> Callable[[Callable[[], DataStreamWriter]], None]:
    """Return a function that runs a streaming job, crashes it and restarts it.

    The crash occurs after the second batch is committed to the store but before Spark checkpoints it.
    """
    original_commit = Store.commit

    def commit_then_fail(
        store: Store, batch: str | None = None, number: int = 0
    ) -> None:
        original_commit(store, batch, number)
        if number == 1:
            raise RuntimeError("lost power")

    def run_and_restart(make_writer: Callable[[], DataStreamWriter]) -> None:
        with pytest.raises(StreamingQueryException, match="lost power"):
            run_available_now(make_writer())
        run_available_now(make_writer())

    monkeypatch.setattr(Store, "commit", commit_then_fail)
    return run_and_restart


def test_sessions_match_batch_after_restart(
    spark, planted, live, folder, run_with_a_crash
):
    run_with_a_crash(
        lambda: engagement.track_sessions(live(LABELLED_INPUTS.app_usage), folder)
    )
    daily_sessions_df = engagement.current_daily_sessions(spark, folder)
    assert_matches_sql(daily_sessions_df, planted, features_sql.DAILY_SESSIONS)
    features_df = engagement.current_app_features(spark, folder)
    assert_matches_sql(features_df, planted, features_sql.APP_FEATURES)


def test_inactive_member_recency_tracks_latest_log_date(spark, tmp_path, folder):
    source, recency = LABELLED_INPUTS.app_usage, []
    for member_id, day in ((1, 1), (2, 10)):
        path = tmp_path / "app_usage.parquet" / f"{day}.parquet"
        write_parquet(path, source.columns, [(member_id, END.replace(day=day))])
        run_available_now(
            engagement.track_sessions(
                stream_input(spark, str(tmp_path), source), folder
            )
        )
        member_row = (
            engagement.current_app_features(spark, folder)
            .where("member_id = 1")
            .first()
        )
        recency.append(
            (member_row.days_since_last_session, member_row.sessions_last_7d)
        )
    assert recency == [(0, 1), (9, 0)]


def test_visits_match_batch_after_restart(
    spark, planted, live, folder, run_with_a_crash
):
    run_with_a_crash(
        lambda: engagement.track_visits(live(LABELLED_INPUTS.web_visits), folder)
    )
    features_df = engagement.current_web_features(spark, folder)
    assert_matches_sql(features_df, planted, features_sql.WEB_FEATURES)


def test_track_visits_rejects_incompatible_feature_rules(spark, tmp_path, folder):
    def ingest_visit(file_name: str, rules: FeatureRules) -> None:
        source = LABELLED_INPUTS.web_visits
        visit = (1, END, None, None, None)
        write_parquet(
            tmp_path / "web_visits.parquet" / file_name, source.columns, [visit]
        )
        run_available_now(
            engagement.track_visits(
                stream_input(spark, str(tmp_path), source), folder, rules
            )
        )

    ingest_visit("first", FeatureRules())
    ingest_visit("second", FeatureRules(new_member_days=10))
    with pytest.raises(StreamingQueryException, match="other rules"):
        ingest_visit("third", FeatureRules(own_site="new.example"))
    assert engagement.current_web_features(spark, folder).first().total_web_visits == 2


def test_topic_visits_match_batch_after_restart(
    spark, planted, live, folder, run_with_a_crash
):
    roster_df = read_input(spark, planted, LABELLED_INPUTS.roster)
    run_with_a_crash(
        lambda: reading.track_topic_visits(
            live(LABELLED_INPUTS.web_visits), roster_df, folder
        )
    )
    roster_ids = {row.member_id for row in roster_df.collect()}
    assert_same_rows(
        reading.current_topic_visits(spark, folder),
        [
            (
                visit["member_id"],
                visit["ts"],
                visit["url"],
                topic,
                visit["member_id"] in roster_ids,
            )
            for visit in run_sql(planted, features_sql.VISIT_TOPICS).to_pylist()
            for topic in ("diabetes", "hypertension", "nutrition")
            if visit[f"is_{topic}_content"]
        ],
    )


def test_care_gaps_match_batch_after_restart(
    spark, planted, live, folder, run_with_a_crash
):
    run_with_a_crash(
        lambda: reading.track_care_gaps(
            live(SCORING_INPUTS.claims), live(SCORING_INPUTS.web_visits), folder
        )
    )
    open_gaps_df = reading.current_care_gaps(spark, folder).where(
        "gap_open AND member_id > 0"
    )
    reference_sql = (
        f"SELECT member_id, condition_name FROM ({features_sql.CARE_GAP_MEMBERS})"
    )
    assert_matches_sql(
        open_gaps_df.select("member_id", "condition_name"), planted, reference_sql
    )


def test_log_quality_matches_batch_after_restart(
    spark, planted, live, folder, run_with_a_crash
):
    run_with_a_crash(
        lambda: quality.track_log_quality(live(LABELLED_INPUTS.web_visits), folder)
    )
    visits_pdf = pq.read_table(f"{planted}/web_visits.parquet").to_pandas()
    assert_same_rows(
        quality.current_log_quality(spark, folder),
        [
            (
                day,
                len(day_pdf),
                *day_pdf.drop(columns="ts").isna().sum(),
                day_pdf.duplicated().sum(),
            )
            for day, day_pdf in visits_pdf.groupby(
                visits_pdf.ts.dt.strftime("%Y-%m-%d").fillna("unknown")
            )
        ],
    )


@pytest.mark.parametrize("time", [END, None])
def test_small_batch_duplicate_check_prunes_stored_files(
    spark, tmp_path, folder, lookups, time
):
    source = LABELLED_INPUTS.web_visits
    timestamps = [None] * 50 + [END.replace(hour=hour) for hour in range(24)]
    initial_visits = [
        (member_id, ts, "u", None, None) for member_id, ts in enumerate(timestamps)
    ]
    for file_name, visits in {
        "first": initial_visits,
        "second": [initial_visits[timestamps.index(time)]],
    }.items():
        write_parquet(
            tmp_path / "web_visits.parquet" / file_name, source.columns, visits
        )
        run_available_now(
            quality.track_log_quality(
                stream_input(spark, str(tmp_path), source), folder
            )
        )

    ((lookup_df, full_table_df),) = lookups
    stored_files = get_scanned_files(full_table_df)
    assert 0 < len(stored_files & get_scanned_files(lookup_df)) < len(stored_files) / 8
    report_df = quality.current_log_quality(spark, folder)
    assert sum(row.duplicate_rows for row in report_df.collect()) == 1


def test_scoring_restart_reuses_features_and_rejects_different_model(
    spark, planted, tmp_path, folder, lookups
):
    def score_new_member(member_id: int, model) -> None:
        roster = SCORING_INPUTS.roster
        path = tmp_path / f"{roster.table}.parquet" / str(member_id)
        write_parquet(path, roster.columns, [(member_id, END)])
        features = scoring.prepare_log_features(spark, planted, folder)
        assert features.version == 1
        members_df = stream_input(spark, str(tmp_path), roster)
        run_available_now(
            scoring.score_member_stream(members_df, features, model, folder)
        )

    for member_id in (1, 2):
        score_new_member(
            member_id, load_model(spark, f"{planted}/model_leaves.parquet")
        )
    with pytest.raises(StreamingQueryException, match="another model"):
        score_new_member(
            3, load_model(spark, f"{planted}/model_leaves.parquet").first_trees(2)
        )
    assert scoring.current_effects(spark, folder).count() == 2
    lookup_df, full_table_df = lookups[-1]
    assert (
        0
        < len(get_scanned_files(lookup_df))
        < len(get_scanned_files(full_table_df)) / 10
    )


def test_member_scores_match_batch_after_restart(
    spark, planted, live, folder, run_with_a_crash
):
    roster = SCORING_INPUTS.roster
    features = scoring.prepare_log_features(spark, planted, folder)
    model = load_model(spark, f"{planted}/model_leaves.parquet")
    run_with_a_crash(
        lambda: scoring.score_member_stream(live(roster), features, model, folder)
    )
    effects_df = scoring.current_effects(spark, folder)
    assert_matches_sql(effects_df, planted, targeting_sql.TREATMENT_EFFECTS)


def test_csv_ingestion_matches_source_tables_after_restart(
    spark, planted, landing, folder, run_with_a_crash
):
    deliveries_df = stream_deliveries(spark, landing, max_files=1)
    run_with_a_crash(lambda: csv_ingest.ingest_deliveries(deliveries_df, folder))
    for source in ALL_INPUTS:
        ingested_df = csv_ingest.read_ingested_input(spark, folder, source).drop(
            "file_id"
        )
        source_rows = run_sql(planted, f"FROM {source.table}").to_pylist()
        assert_same_rows(
            ingested_df,
            [[None if v == "" else v for v in row.values()] for row in source_rows],
        )


def test_redelivered_file_is_ingested_once(spark, tmp_path, folder):
    file_name = SCORING_INPUTS.app_usage.file_name
    first_file, second_file = (
        (n, file_name, f"member_id,timestamp\n{n},2025-07-14\nx,\n") for n in (1, 2)
    )
    for batch_name, files in {
        "a": [first_file, first_file],
        "b": [first_file, second_file],
    }.items():
        write_parquet(
            tmp_path / "csv_files.parquet" / batch_name, DELIVERY_COLUMNS, files
        )
        run_available_now(
            csv_ingest.ingest_deliveries(
                stream_deliveries(spark, str(tmp_path)), folder
            )
        )
    assert_same_rows(
        csv_ingest.ingest_summary(spark, folder), [(file_name, 2, 2, 2, 2, END)]
    )


def test_large_csv_file_is_ingested_without_losing_records(spark, tmp_path, folder):
    csv_dir = tmp_path / SCORING_INPUTS.claims.file_name
    csv_dir.mkdir(parents=True)
    header = "member_id,diagnosis_date,icd_code\n"
    record = f"1,2025-07-14,{'x' * 999}\n"
    record_count = 16 * 2**20 // len(record) + 1
    for file_name, records in {
        "a [1] 50%.csv": record,
        "b.csv": f'2,,5"\n{record * record_count}',
    }.items():
        (csv_dir / file_name).write_text(header + records)
        run_available_now(
            csv_ingest.ingest_deliveries(
                stream_deliveries(spark, str(tmp_path)), folder
            )
        )
    ingested_df = csv_ingest.read_ingested_input(spark, folder, SCORING_INPUTS.claims)
    assert_same_rows(
        ingested_df.groupBy("file_id").count(), [(1, 1), (2, record_count + 1)]
    )


def test_csv_file_missing_required_column_is_fully_quarantined(spark, tmp_path, folder):
    csv_dir = tmp_path / SCORING_INPUTS.app_usage.file_name
    csv_dir.mkdir(parents=True)
    (csv_dir / "good.csv").write_text("member_id,timestamp\n1,2025-07-14\n1,\nx,\n")
    (csv_dir / "narrow.csv").write_text("member_id,time\n2,2025-07-15\n3,2025-07-15\n")
    (csv_dir / "bare.csv").write_text("timestamp,member_id\n")
    run_available_now(
        csv_ingest.ingest_deliveries(stream_deliveries(spark, str(tmp_path)), folder)
    )
    summary_df = csv_ingest.ingest_summary(spark, folder)
    assert_same_rows(
        summary_df, [(SCORING_INPUTS.app_usage.file_name, 3, 2, 3, 1, END)]
    )
