"""Tests that batched scoring of large models matches SQL and MLlib, using synthetic trees and members."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel

from tests.comparison import get_query_plan
from upliftspark.config import TrainingSettings
from upliftspark.functions.sql import with_columns
from upliftspark.models import ensemble
from upliftspark.models.boosting import BoostedTrees, fit_boosted_trees
from upliftspark.models.ensemble import Leaf, SplitCondition, TreeEnsemble
from upliftspark.runtime import create_small_dataframe

INPUTS = ("days", "share", "outreach")
ARROW_UDF_OPERATOR = "ArrowEvalPython"


@pytest.fixture(scope="module")
def members(spark):
    rng = random.Random(1)
    shares = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        *(step / 4 for step in range(-20, 20)),
    ]
    days = [None, *range(-5, 6)]
    rows = [
        (member_id, rng.choice(days), rng.choice(shares), member_id % 2)
        for member_id in range(500)
    ]
    return create_small_dataframe(
        spark, rows, "member_id int, days bigint, share double, outreach int"
    )


def make_random_leaves(
    rng: random.Random, depth: int, path: tuple[SplitCondition, ...] = ()
) -> list[Leaf]:
    if not depth:
        return [Leaf(path, rng.uniform(-0.2, 0.2))]
    split = rng.choice(INPUTS), rng.randint(-8, 8) / 2
    subtrees = (
        make_random_leaves(rng, depth - 1, (*path, SplitCondition(*split, below)))
        for below in (True, False)
    )
    return [leaf for subtree in subtrees for leaf in subtree]


@pytest.fixture(scope="module")
def large() -> TreeEnsemble:
    """Build an ensemble that includes a single-leaf tree, an incomplete tree and one with over 256 leaves.

    The largest tree has more leaves than a single byte can index.
    """
    rng = random.Random(2)
    trees = [make_random_leaves(rng, depth) for depth in (0, 9, *[4] * 32)] + [
        make_random_leaves(rng, 3)[3:]
    ]
    return TreeEnsemble(dict(enumerate(trees, start=1)), INPUTS)


def test_large_model_scores_all_stages_in_one_batched_pass(large, members, monkeypatch):
    scored_df = large.score_stages(members, [1, 20, 35], ["member_id"])
    assert get_query_plan(scored_df).count(ARROW_UDF_OPERATOR) == 1
    monkeypatch.setattr(ensemble, "MIN_BATCHED_LEAVES", math.inf)
    expected_df = large.score_stages(members, [1, 20, 35], ["member_id"])
    assert sorted(scored_df.collect()) == sorted(expected_df.collect())


def test_overlapping_leaves_fall_back_to_sql_scoring(large, members):
    overlapping_leaves = [
        Leaf((SplitCondition(name, 1.0, True),), 0.5) for name in INPUTS
    ]
    model = TreeEnsemble({**large.trees, 36: overlapping_leaves}, INPUTS)
    assert ARROW_UDF_OPERATOR not in get_query_plan(
        model.score_stages(members, [36], ["member_id"])
    )


@pytest.mark.parametrize("fixed", [{}, {"outreach": 1}])
def test_batched_scoring_matches_sql_exactly(large, members, monkeypatch, fixed):
    scored_df = large.score(members.drop(*fixed), "p", **fixed)
    assert ARROW_UDF_OPERATOR in get_query_plan(scored_df)
    monkeypatch.setattr(ensemble, "MIN_BATCHED_LEAVES", math.inf)
    expected_df = large.score(members.drop(*fixed), "p", **fixed)
    assert scored_df.toPandas().equals(expected_df.toPandas())


@pytest.fixture(scope="module")
def fitted(members) -> BoostedTrees:
    valid_df = members.where("days IS NOT NULL AND abs(share) < 9")
    labelled_df = with_columns(
        valid_df, churn="INT(days + share - 3 * outreach > member_id % 5)"
    )
    return fit_boosted_trees(labelled_df, INPUTS, 2.0, TrainingSettings(trees=3))


@pytest.mark.parametrize("fixed", [{}, {"outreach": 0}])
def test_batched_scoring_matches_mllib_and_rejects_nulls(
    fitted, members, monkeypatch, fixed
):
    non_null_df = members.where("days IS NOT NULL AND share IS NOT NULL").drop(*fixed)
    expected_df = fitted.score(non_null_df, "p", **fixed)
    scored_with_nulls = [fitted.score(members, "p", **fixed)]
    monkeypatch.setattr(ensemble, "MIN_BATCHED_LEAVES", 1)
    scored_df = fitted.score(non_null_df, "p", **fixed)
    assert (
        ARROW_UDF_OPERATOR in get_query_plan(scored_df)
        and scored_df.columns == expected_df.columns
    )
    np.testing.assert_allclose(
        scored_df.toPandas().p, expected_df.toPandas().p, rtol=0, atol=1e-14
    )
    for invalid_df in (*scored_with_nulls, fitted.score(members, "p", **fixed)):
        with pytest.raises(Exception, match="(?i)null"):
            invalid_df.collect()


def test_to_ensemble_is_cached_and_does_not_save_model(spark, fitted, monkeypatch):
    model = BoostedTrees(fitted.fitted, fitted.inputs)
    monkeypatch.setattr(
        type(model.fitted), "write", lambda _: pytest.fail("The model was saved")
    )
    tree_ensemble = model.to_ensemble(spark)
    assert model.to_ensemble(spark) is tree_ensemble
    min_features = Vectors.dense([-math.inf] * len(INPUTS))
    trees = zip(
        tree_ensemble.trees.values(),
        model.fitted.trees,
        model.fitted.treeWeights,
        strict=True,
    )
    for leaves, mllib_tree, weight in trees:
        assert 2 * len(leaves) - 1 == mllib_tree.numNodes
        assert leaves[0].value == 2 * weight * mllib_tree.predict(min_features)


def test_load_does_not_create_python_tree_wrappers(
    spark, fitted, members, monkeypatch, folder
):
    fitted.save(spark, folder)
    monkeypatch.setattr(
        DecisionTreeRegressionModel, "__init__", lambda *_: pytest.fail("Wrapped")
    )
    loaded_model = BoostedTrees.load(spark, folder)
    non_null_df = members.dropna()
    assert (
        loaded_model.score(non_null_df, "p").collect()
        == fitted.score(non_null_df, "p").collect()
    )
    assert loaded_model.to_ensemble(spark) == fitted.to_ensemble(spark)
