"""Tests for model training: reproducibility across core counts, row sampling and partitioning."""

import subprocess
import sys
from pathlib import Path

import pytest
from upliftspark.config import TrainingSettings
from upliftspark.functions.sql import with_columns
from upliftspark.models import boosting
from upliftspark.models.boosting import fit_boosted_trees
from upliftspark.runtime import build_session

FEW_TREES = TrainingSettings(trees=2)


def make_noisy_members(spark):
    features_df = spark.range(16_000).selectExpr(
        "id AS member_id", "id % 97 AS a", "hash(id) % 50 AS b"
    )
    return with_columns(features_df, churn="INT(a + b + hash(1, member_id) % 80 > 70)")


def predict_probabilities(spark) -> list[float]:
    members_df = make_noisy_members(spark)
    model = fit_boosted_trees(members_df, ["a", "b"], 2.0, FEW_TREES)
    scored_df = model.score(members_df, "p").orderBy("member_id")
    return [round(row.p, 12) for row in scored_df.collect()]


def print_probabilities_on_one_core() -> None:
    print(
        predict_probabilities(
            build_session(**{"spark.master": "local[1]", "spark.ui.enabled": "false"})
        )
    )


def test_model_does_not_depend_on_core_count(spark):
    script = f"import {__name__} as tests; tests.print_probabilities_on_one_core()"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert stdout.decode().splitlines()[-1] == str(predict_probabilities(spark))


def test_max_fit_rows_downsamples_training_data(spark):
    """Each child node requires 400 rows, so a sample of about 600 rows cannot be split."""
    full_settings = TrainingSettings(trees=1, min_child_weight=100.0)
    sample_settings = TrainingSettings(
        trees=1, min_child_weight=100.0, max_fit_rows=600
    )
    full_model, sample_model = (
        fit_boosted_trees(
            make_noisy_members(spark), ["a", "b"], 1.0, settings
        ).to_ensemble(spark)
        for settings in (full_settings, sample_settings)
    )
    assert len(sample_model.trees[1]) == 1 < len(full_model.trees[1])


def test_concurrent_fits_share_partition_budget_and_preserve_all_rows(
    spark, monkeypatch
):
    materialize = boosting.materialize
    row_and_partition_counts = []

    def materialize_spy(df):
        df = materialize(df)
        row_and_partition_counts.append((df.count(), df.rdd.getNumPartitions()))
        return df

    monkeypatch.setattr(boosting, "materialize", materialize_spy)
    stump_settings = TrainingSettings(trees=1, max_depth=1)
    for num_rows, num_fits in ((60_000, 1), (60_000, 2), (15_000, 5)):
        members_df = spark.range(num_rows).selectExpr(
            "id AS member_id", "id % 7 AS a", "id % 2 AS churn"
        )
        fit_boosted_trees(members_df, ["a"], 1.0, stump_settings, side_by_side=num_fits)
    assert row_and_partition_counts == [(60_000, 12), (60_000, 6), (15_000, 3)]
