"""Tests for scoring tree ensembles, fitting boosted trees, and saving and loading both."""

import random

import pytest

from tests import brute_force
from tests.comparison import data_dir, get_query_plan
from tests.samples import TREES, make_tree, write_leaves
from upliftspark.config import DEFAULT_RULES, TrainingSettings
from upliftspark.errors import InputError, ModelError
from upliftspark.features.matrix import get_model_inputs
from upliftspark.models.boosting import fit_boosted_trees
from upliftspark.models.ensemble import MAX_LEAVES_SETTING, Leaf, TreeEnsemble
from upliftspark.models.inspection import _compute_staged_losses
from upliftspark.models.loading import load_model
from upliftspark.queries.common import build_labelled_features
from upliftspark.runtime import materialize

FEW_TREES = TrainingSettings(trees=4)


@pytest.fixture(scope="module")
def matrix(spark, planted):
    return materialize(build_labelled_features(spark, planted, DEFAULT_RULES))


@pytest.fixture(scope="module")
def fitted(matrix):
    return fit_boosted_trees(matrix, get_model_inputs(), 2.5, FEW_TREES)


def collect_scores(model, matrix, **fixed) -> list[float]:
    scored_df = model.score(matrix, "p", **fixed).select("member_id", "p")
    return [row.p for row in sorted(scored_df.collect())]


def brute_force_scores(trees, matrix, **fixed):
    members_pdf = matrix.toPandas().sort_values("member_id").assign(**fixed)
    return pytest.approx(
        brute_force.probability(brute_force.log_odds(trees, members_pdf)), abs=1e-12
    )


@pytest.mark.parametrize("fixed", [{}, {"outreach": 0}, {"outreach": 1}])
def test_nested_tree_scores_match_brute_force(spark, matrix, fixed):
    model = load_model(spark, f"{data_dir('sf0.001')}/model_leaves.parquet")
    assert collect_scores(model, matrix, **fixed) == brute_force_scores(
        model.trees, matrix, **fixed
    )


def test_scoring_supports_unordered_split_conditions_and_single_leaf_trees(matrix):
    rng = random.Random(5)
    trees = {
        tree_id: [
            Leaf(tuple(rng.sample(leaf.path, len(leaf.path))), leaf.value)
            for leaf in leaves
        ]
        for tree_id, leaves in TREES.items()
    }
    trees[9] = [Leaf((), -0.5)]
    model = TreeEnsemble(trees, get_model_inputs())
    assert collect_scores(model, matrix, outreach=1) == brute_force_scores(
        trees, matrix, outreach=1
    )


def test_load_model_rejects_unknown_feature(spark, tmp_path):
    write_leaves(tmp_path / "leaves.parquet", {1: make_tree("churn", 1.0, 0.0, 9.0)})
    with pytest.raises(ModelError, match="churn"):
        load_model(spark, str(tmp_path / "leaves.parquet"))


def test_max_leaves_is_configurable(spark, planted):
    session = spark.newSession()
    session.conf.set(MAX_LEAVES_SETTING, "5")
    with pytest.raises(InputError, match=MAX_LEAVES_SETTING):
        load_model(session, f"{planted}/model_leaves.parquet")


def test_features_are_resolved_by_name_and_required(fitted, matrix):
    assert collect_scores(
        fitted, matrix.select(*reversed(matrix.columns))
    ) == collect_scores(fitted, matrix)
    with pytest.raises(ModelError, match="total_claims"):
        fitted.score(matrix.drop("total_claims"), "p")


def test_ensemble_conversion_and_save_load_round_trip_preserve_scores(
    spark, fitted, matrix, tmp_path
):
    expected = pytest.approx(collect_scores(fitted, matrix), abs=1e-12)
    for name, model in {"trees": fitted, "leaves": fitted.to_ensemble(spark)}.items():
        model.save(spark, str(tmp_path / name))
        assert (
            tmp_path / name / "input_names.txt"
        ).read_text().splitlines() == get_model_inputs()
        assert (
            collect_scores(load_model(spark, str(tmp_path / name)), matrix) == expected
        )


def test_smaller_model_matches_truncated_ensemble_regardless_of_row_order(
    spark, fitted, matrix
):
    shuffled_df = matrix.repartition(5).sortWithinPartitions("total_claims")
    smaller_model = fit_boosted_trees(
        shuffled_df, get_model_inputs(), 2.5, TrainingSettings(trees=2)
    )
    expected = pytest.approx(collect_scores(smaller_model, matrix), abs=1e-12)

    tree_ensemble = fitted.to_ensemble(spark)
    assert collect_scores(tree_ensemble.first_trees(2), matrix) == expected
    staged_scores_df = tree_ensemble.score_stages(
        matrix, [1, 2, 4], keep=["member_id"]
    ).where("trees = 2")
    assert [row.churn_prob for row in sorted(staged_scores_df.collect())] == expected


def test_staged_losses_avoid_per_tree_transform_lambda(matrix):
    losses_df = _compute_staged_losses(matrix, TreeEnsemble(TREES, get_model_inputs()))
    assert "transform(" not in get_query_plan(losses_df)
    assert losses_df.where("loss > 0").count() == matrix.count() * len(TREES)


def test_fit_requires_both_classes(matrix):
    with pytest.raises(InputError, match="both churners and non-churners"):
        fit_boosted_trees(matrix.where("churn = 0"), get_model_inputs(), 1.0, FEW_TREES)
