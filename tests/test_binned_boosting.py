"""Tests on synthetic members that large, binned fits match MLlib without its row-level passes."""

import gc
import threading

import numpy as np
import pytest
from pyspark.errors import IllegalArgumentException

from upliftspark.config import TrainingSettings
from upliftspark.functions.sql import project, with_columns
from upliftspark.models import binned, boosting, histograms, sampling
from upliftspark.models.boosting import BoostedTrees, fit_boosted_trees

INPUTS = {
    "days": "pmod(hash(1, id), 700)",
    "signed": "hash(2, id) / 1e9",
    "mostly_zero": "greatest(hash(3, id) % 90 - 40, 0)",
    "few": "pmod(hash(4, id), 5)",
    "flag": "pmod(hash(5, id), 2)",
    "rare": "INT(pmod(hash(6, id), 2000) = 0)",
    "always_zero": "0",
    "constant": "3",
}
NOISY_LABEL_SQL = "INT(days / 10 + 9 * signed + mostly_zero + 9 * flag * few + hash(7, member_id) % 150 > 99)"
PARTLY_SEPARABLE_LABEL_SQL = f"IF(few = 0, 0, {NOISY_LABEL_SQL})"


def make_members_df(spark, num_rows: int, churn_sql: str = NOISY_LABEL_SQL):
    return with_columns(
        project(spark.range(num_rows), member_id="id", **INPUTS), churn=churn_sql
    )


def refuse(*_):
    raise AssertionError("The rows went to MLlib's learner")


@pytest.mark.parametrize(
    ("rows", "churn", "settings"),
    [
        (
            70_000,
            NOISY_LABEL_SQL,
            TrainingSettings(trees=binned.TREES_PER_SPAN + 2, fit_tasks=3),
        ),
        (
            50_000,
            PARTLY_SEPARABLE_LABEL_SQL,
            TrainingSettings(trees=1, feature_sample=0.6, seed=-7),
        ),
        (
            50_000,
            NOISY_LABEL_SQL,
            TrainingSettings(trees=2, max_depth=7, fit_tasks=2, min_child_weight=40),
        ),
        (
            50_000,
            NOISY_LABEL_SQL,
            TrainingSettings(trees=2, max_depth=2, row_sample=1, feature_sample=1),
        ),
        (50_000, NOISY_LABEL_SQL, TrainingSettings(trees=2, max_depth=0)),
    ],
    ids=["two spans", "pure nodes", "deep", "no sampling", "no splits"],
)
def test_binned_fit_matches_mllib(spark, monkeypatch, folder, rows, churn, settings):
    members_df = make_members_df(spark, rows, churn)
    with monkeypatch.context() as patch:
        patch.setattr(boosting._BoostingEstimator, "fit", refuse)
        fit_boosted_trees(members_df, list(INPUTS), 2.7, settings).save(spark, folder)
    model = BoostedTrees.load(spark, folder)
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", rows + 1)
    mllib_model = fit_boosted_trees(members_df, list(INPUTS), 2.7, settings)

    scores_pdf = mllib_model.score(
        model.score(members_df, "found"), "expected"
    ).toPandas()
    np.testing.assert_allclose(
        scores_pdf.found, scores_pdf.expected, rtol=0, atol=1e-12
    )
    assert model.fitted.totalNumNodes == mllib_model.fitted.totalNumNodes
    assert model.importances() == pytest.approx(mllib_model.importances())


def test_aggregation_task_count_only_affects_rounding(spark, monkeypatch):
    members_df = make_members_df(spark, 70_000)
    settings = TrainingSettings(trees=2)
    monkeypatch.setattr(binned, "MIN_ROWS_PER_TASK", 10_000)
    multi_task_model, single_task_model = (
        fit_boosted_trees(members_df, list(INPUTS), 2.7, settings, at_once=num_fits)
        for num_fits in (1, 1000)
    )
    scores_pdf = multi_task_model.score(
        single_task_model.score(members_df, "found"), "expected"
    ).toPandas()
    np.testing.assert_allclose(
        scores_pdf.found, scores_pdf.expected, rtol=0, atol=1e-12
    )


def test_trees_split_on_extra_bins_from_overweighted_sample(spark, monkeypatch):
    def compute_overweighted_thresholds(examples, rows, weight, seed):
        return original_bin_thresholds(examples, rows, 0.8 * weight, seed)

    original_bin_thresholds = sampling.bin_thresholds
    monkeypatch.setattr(sampling, "bin_thresholds", compute_overweighted_thresholds)
    members_df = make_members_df(spark, 50_000, "INT(days > 650)")
    stump_settings = TrainingSettings(1, max_depth=1)
    left_leaf, _ = (
        fit_boosted_trees(members_df, ["days"], 1.0, stump_settings)
        .to_ensemble(spark)
        .trees[1]
    )
    assert left_leaf.path[0].threshold == pytest.approx(650, abs=15)


def test_binned_fit_rejects_null_features_and_out_of_range_settings(spark):
    members_df = make_members_df(spark, 50_000)
    with pytest.raises(IllegalArgumentException, match="subsamplingRate"):
        fit_boosted_trees(
            members_df, ["days"], 1.0, TrainingSettings(trees=1, row_sample=1.5)
        )
    null_feature_df = with_columns(members_df, days="IF(member_id = 7, NULL, days)")
    with pytest.raises(Exception, match="must not be null"):
        fit_boosted_trees(null_feature_df, ["days"], 1.0, TrainingSettings(trees=1))


def test_later_tree_levels_use_truncated_lineage_and_frozen_gc_objects(
    spark, monkeypatch
):
    def spy_sum_over(blocks, task, rules, nodes):
        def count_frozen_after_task(partition):
            list(task(partition, rules=rules, nodes=nodes))
            yield gc.get_freeze_count()

        lineages.append(blocks.toDebugString().decode())
        freeze_counts.extend(blocks.mapPartitions(count_frozen_after_task).collect())
        return original_sum_over(blocks, task, rules, nodes)

    original_sum_over = binned._sum_over
    lineages = []
    freeze_counts = []
    monkeypatch.setattr(binned, "_sum_over", spy_sum_over)
    fit_boosted_trees(
        make_members_df(spark, 50_000), ["days"], 1.0, TrainingSettings(1, max_depth=2)
    )
    assert "Shuffled" in lineages[0] and "Shuffled" not in lineages[1]
    assert min(freeze_counts) >= histograms.MIN_FROZEN_OBJECTS


def test_feature_samples_are_prefetched_in_order():
    def generate_samples():
        yield [0]
        yield [1]
        last_sample_reached.set()
        yield [2]

    last_sample_reached = threading.Event()
    with binned._prefetch_feature_samples(generate_samples(), 3) as prefetched:
        assert last_sample_reached.wait(30)
        assert list(prefetched) == [[0], [1], [2]]


def test_routes_rows_to_leaves_of_unbalanced_tree():
    packed_bins = np.arange(8, dtype=np.uint16)[None]
    rules = [(1, 0, 7, 4), (3, 0, 7, 6), (2, 0, 7, 0), (5, 0, 7, 3), (10, 0, 7, 1)]
    assert histograms._route_to_leaves(packed_bins, rules).tolist() == [
        4,
        20,
        21,
        21,
        11,
        6,
        6,
        7,
    ]
