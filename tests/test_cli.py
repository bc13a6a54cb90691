"""Tests for the CLI and its settings file."""

from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import END, to_csv, write_parquet
from upliftspark.cli import main
from upliftspark.config import Condition, PriorityWeights, Topic, parse_settings
from upliftspark.features.matrix import labelled_matrix
from upliftspark.plans import incremental
from upliftspark.plans.ingest import open_inputs
from upliftspark.plans.targeting import read_outreach_list
from upliftspark.queries import features_sql, targeting_sql
from upliftspark.queries.catalog import QUERIES
from upliftspark.sources.runs import current_run
from upliftspark.sources.schemas import (
    ALL_INPUTS,
    LABELLED_INPUTS,
    SCORING_INPUTS,
    Population,
)

SETTINGS = """
[rules]
observation_end = 2026-01-31
other_health_sites = ["a.example"]

[[rules.conditions]]
name = "asthma"
icd_code = "J45"
topic = "breathing"
keywords = ["inhaler"]
categories = []

[training]
trees = 2

[policy]
cost_per_member = 0.01
weights = { tenure = 0 }
"""


def test_settings_override_only_specified_keys():
    rules, training, policy = parse_settings(SETTINGS)
    assert rules.observation_end == date(2026, 1, 31)
    assert rules.health_sites == ("own.example", "a.example")
    assert rules.conditions == (
        Condition("asthma", "J45", Topic("breathing", ("inhaler",), ())),
    )
    assert (training.trees, training.max_depth) == (2, 4)
    assert (policy.cost_per_member, policy.weights) == (
        0.01,
        PriorityWeights(2, 1.5, 0),
    )
    with pytest.raises(ValueError, match="trainig"):
        parse_settings("[trainig]")


@pytest.fixture(scope="module")
def plain_csv(planted, tmp_path_factory) -> str:
    """Return a directory containing only the synthetic inputs, as one CSV file each."""
    csv_dir = tmp_path_factory.mktemp("csv")
    for source in ALL_INPUTS:
        rows = pq.read_table(f"{planted}/{source.table}.parquet").to_pylist()
        path = csv_dir / source.file_name
        path.parent.mkdir(exist_ok=True)
        path.write_text(to_csv(source, (row.values() for row in rows)), newline="")
    return str(csv_dir)


def test_catalog_queries_read_csv_directory(spark, planted, plain_csv):
    matrix_df = QUERIES["training_feature_matrix"](spark, plain_csv)
    delivery_dfs = open_inputs(spark, planted, LABELLED_INPUTS, "csv")
    assert_same_rows(matrix_df, labelled_matrix(Population(*delivery_dfs)).collect())

    expected = []
    for source in ALL_INPUTS:
        source_pdf = pd.read_csv(f"{plain_csv}/{source.file_name}", dtype=str)
        issue_counts = source_pdf.isna().sum().sum(), source_pdf.duplicated().sum()
        expected.append((source.table, *source_pdf.shape, *issue_counts))
    assert_same_rows(QUERIES["data_quality_report"](spark, plain_csv), expected)


def test_queries_apply_same_policy_as_targeting_job(spark, planted, tmp_path, folder):
    config_path = tmp_path / "settings.toml"
    job_dir = str(tmp_path / "job")
    config_path.write_text(
        "[policy]\ncost_per_member = 0.03\nweights = { condition = 0, content = 0 }"
    )
    common_args = ["--input", planted, "--config", str(config_path)]

    def run_query(name: str):
        main(["query", name, *common_args, "--output", folder])
        return current_run(spark, folder).read_table(name)

    main(["target", *common_args, "--output", job_dir])
    outreach_rows = read_outreach_list(current_run(spark, job_dir)).collect()
    assert all(row.priority_score == row.tenure_norm for row in outreach_rows)
    assert_same_rows(run_query("outreach_targeting"), outreach_rows)
    assert run_query("outreach_size").first().outreach_size == len(outreach_rows)
    assert sum(
        row.selected for row in run_query("outreach_list_profile").collect()
    ) == len(outreach_rows)
    assert (
        max(row.priority_score for row in run_query("priority_scores").collect()) == 1
    )


def test_rejects_new_files_in_already_applied_batch(spark, tmp_path, folder, caplog):
    source = SCORING_INPUTS.app_usage
    table_dir = tmp_path / f"{source.table}.parquet"
    command = ["update", "daily-sessions", "--input", str(tmp_path), "--output", folder]
    write_parquet(table_dir / "first", source.columns, [(1, END)])
    main(command)
    main(command)
    assert "Skipped batch" in caplog.text

    write_parquet(table_dir / "second", source.columns, [(2, END)])
    with pytest.raises(SystemExit, match="applied with other rows"):
        main(command)
    assert incremental.stored_daily_sessions(spark, folder).first().sessions == 1


def test_run_from_csv_saves_reusable_model_for_targeting(
    spark, planted, plain_csv, tmp_path
):
    (tmp_path / "settings.toml").write_text(SETTINGS)
    config_path, run_dir, target_dir = (
        str(tmp_path / name) for name in ("settings.toml", "whole", "later")
    )

    main(["run", "--input", plain_csv, "--output", run_dir, "--config", config_path])
    main(
        [
            "target",
            "--input",
            planted,
            "--model",
            run_dir,
            "--output",
            target_dir,
            "--config",
            config_path,
        ]
    )
    outreach_rows = read_outreach_list(current_run(spark, run_dir)).collect()
    assert outreach_rows
    assert_same_rows(read_outreach_list(current_run(spark, target_dir)), outreach_rows)


def test_query_publishes_result_and_rerun_replaces_it(spark, planted, folder, capsys):
    command = ["query", "tenure_features", "--input", planted, "--output", folder]
    main([*command, "--observation-end", "2030-01-01"])
    first_run = current_run(spark, folder)
    assert first_run.read_table("tenure_features").where("is_new_member = 1").isEmpty()

    main(command)
    second_run = current_run(spark, folder)
    assert_matches_sql(
        second_run.read_table("tenure_features"), planted, features_sql.TENURE_FEATURES
    )
    main(["current", "--output", folder])
    main(["stale", "--output", folder])
    assert capsys.readouterr().out.split() == [second_run.folder, first_run.folder]


def test_update_stores_outreach_list(spark, planted, folder):
    main(["update", "outreach-list", "--input", planted, "--output", folder])
    stored_df = incremental.stored_outreach_list(spark, folder)
    assert_matches_sql(stored_df, planted, targeting_sql.OUTREACH_TARGETING)


@pytest.mark.parametrize(
    ("job", "view", "column"),
    [
        ("update daily-sessions", "daily-sessions", "sessions"),
        ("update claims-features", "claims-features", "total_claims"),
        ("update roster", "roster", "records"),
        ("stream sessions", "app-features", "total_sessions"),
        ("stream visits", "web-features", "total_web_visits"),
        ("stream topic-visits", "topic-visits", "on_roster"),
        ("stream care-gaps", "care-gaps", "gap_open"),
        ("stream log-quality", "log-quality", "duplicate_rows"),
        ("stream effects", "effects", "cate"),
        ("stream csv", "csv-summary", "loaded_rows"),
    ],
)
def test_job_output_can_be_exported(
    spark, landing, tmp_path, folder, job, view, column
):
    store_dir = str(tmp_path / "stored")
    main([*job.split(), "--input", landing, "--output", store_dir])
    main(["compact", "--output", store_dir])
    main(["export", view, "--input", store_dir, "--output", folder])
    assert any(
        row[column] for row in current_run(spark, folder).read_table(view).collect()
    )


def test_outreach_list_from_streaming_rollups_matches_batch(
    spark, planted, landing, tmp_path, folder
):
    rollups_dir = str(tmp_path / "rollups")
    store_dir = str(tmp_path / "stored")
    for job in ("sessions", "diagnoses", "visits"):
        main(["stream", job, "--input", landing, "--output", f"{rollups_dir}/{job}"])

    main(
        [
            "update",
            "outreach-list",
            "--input",
            planted,
            "--rollups",
            rollups_dir,
            "--output",
            store_dir,
        ]
    )
    main(["export", "outreach-list", "--input", store_dir, "--output", folder])
    exported_df = current_run(spark, folder).read_table("outreach-list")
    assert_matches_sql(exported_df, planted, targeting_sql.OUTREACH_TARGETING)


def test_missing_input_exits_with_clear_error(spark, tmp_path, folder):
    with pytest.raises(SystemExit, match="Missing input: .*churn_labels"):
        main(["train", "--input", str(tmp_path), "--output", folder])
