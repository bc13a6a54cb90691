"""Training job for a single churn model that takes outreach as a feature (an S-learner).

See Künzel et al., "Metalearners for estimating heterogeneous treatment effects", PNAS 2019.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import (
    DEFAULT_RULES,
    DEFAULT_TRAINING,
    FeatureRules,
    TrainingSettings,
)
from upliftspark.errors import InputError
from upliftspark.features.matrix import feature_matrix, get_feature_names
from upliftspark.functions.sql import literal, project, with_columns
from upliftspark.models.base import ChurnModel
from upliftspark.models.boosting import BoostedTrees, fit_boosted_trees
from upliftspark.models.loading import MODEL_FOLDER, load_model
from upliftspark.operators import effects, metrics
from upliftspark.operators.splits import with_split
from upliftspark.plans.ingest import InputFormat, open_population, report_row_counts
from upliftspark.runtime import run_concurrently
from upliftspark.sources.runs import Run, publish
from upliftspark.sources.schemas import LABELLED_INPUTS, MEMBER_COLUMNS, Population

SCORE_COLUMNS = (
    "member_id",
    "churn",
    "outreach",
    "split",
    "churn_prob",
    "predicted_churn",
)

# Maximum absolute difference in predicted probability after a model is saved and reloaded.
RELOAD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrainingSet:
    """A stored, labelled feature matrix and the class weight computed from the full roster."""

    matrix: DataFrame
    features: Sequence[str]
    positive_weight: float

    def fit(
        self,
        condition: str,
        settings: TrainingSettings,
        input_cols: Sequence[str] | None = None,
        side_by_side: int = 1,
        at_once: int = 1,
    ) -> BoostedTrees:
        """Fit on the rows matching ``condition``, using the uplift model's inputs by default."""
        input_cols = input_cols or [*self.features, "outreach"]
        train_df = self.matrix.filter(condition)
        weight = self.positive_weight
        return fit_boosted_trees(
            train_df,
            input_cols,
            weight,
            settings,
            side_by_side=side_by_side,
            at_once=at_once,
        )


def build_training_set(
    population: Population, run: Run, rules: FeatureRules
) -> TrainingSet:
    """Write the feature matrix with the roster's label and split columns.

    Fails fast if either class is missing.
    """
    features = get_feature_names(rules)
    balance = metrics.class_balance(population.roster)
    (classes,) = run.report(
        "training_matrix", with_columns(balance, features=str(len(features)))
    )
    if not (classes.churners and classes.non_churners):
        raise InputError("Training needs both churners and non-churners")
    labels = [name for name in population.roster.columns if name not in MEMBER_COLUMNS]
    matrix = run.write_table(
        "training_matrix", feature_matrix(population, rules, keep=labels)
    )
    return TrainingSet(matrix, features, classes.positive_weight)


def build_split_training_set(
    population: Population, run: Run, rules: FeatureRules, settings: TrainingSettings
) -> TrainingSet:
    """Assign each member a ``split``, then build the training set."""
    roster = with_split(population.roster, settings)
    return build_training_set(population._replace(roster=roster), run, rules)


def fit_uplift_model(
    population: Population,
    run: Run,
    rules: FeatureRules = DEFAULT_RULES,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> tuple[BoostedTrees, DataFrame]:
    """Fit on the train split, save the model, and return it with the matrix of both splits."""
    training = build_split_training_set(population, run, rules, settings)
    model = training.fit("split = 'train'", settings)
    model.save(run.spark, run.path(MODEL_FOLDER))
    return model, training.matrix


def report_performance(model: ChurnModel, matrix: DataFrame, run: Run) -> DataFrame:
    """Return AUC and confusion counts per split, and write the member scores for auditing."""
    scores = project(effects.with_churn_score(matrix, model), *SCORE_COLUMNS)
    members = run.write_table("member_scores", scores)
    return metrics.split_performance(
        members, metrics.threshold_sweep(members, ["split"])
    )


def evaluate(model: ChurnModel, matrix: DataFrame, run: Run) -> DataFrame:
    """Write all evaluation outputs for a fitted model and return each member's score and effect."""
    scores = effects.with_score_from_effects(effects.with_effects(matrix, model))
    scores = project(scores, *SCORE_COLUMNS, *effects.EFFECT_COLUMNS)
    members = run.write_table("member_scores", scores)
    sweep = metrics.threshold_sweep(members, ["split"])
    held_out = "split = 'validation'"
    run_concurrently(
        run.spark,
        lambda: run.report("performance", metrics.split_performance(members, sweep)),
        lambda: run.report("effect_summary", effects.effect_summary(members)),
        lambda: run.write_table(
            "class_report", metrics.class_report(members.filter(held_out))
        ),
        lambda: run.write_table("roc_curve", metrics.roc_curve(sweep, ["split"])),
        lambda: run.write_table(
            "pr_curve", metrics.precision_recall_curve(sweep.filter(held_out))
        ),
        lambda: run.write_table("effect_histogram", effects.effect_histogram(members)),
        lambda: run.write_table(
            "cumulative_effect", effects.cumulative_effect(members)
        ),
    )
    return members


def effects_after_reload(
    matrix: DataFrame,
    original_model: ChurnModel,
    path: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return effects from the model at ``path`` and flag whether they match ``original_model``."""
    scored = effects.with_effects(matrix, load_model(matrix.sparkSession, path, rules))
    scored = original_model.score(scored, "unsaved_without", outreach=0)
    scored = original_model.score(scored, "unsaved_with", outreach=1)
    difference = (
        "greatest(abs(churn_prob_no_outreach - unsaved_without),"
        " abs(churn_prob_with_outreach - unsaved_with))"
    )
    matches = f"{difference} <= {literal(RELOAD_TOLERANCE)}"
    return project(
        scored, "member_id", *effects.EFFECT_COLUMNS, matches_unsaved=matches
    )


def run_training(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: FeatureRules = DEFAULT_RULES,
    settings: TrainingSettings = DEFAULT_TRAINING,
    input_format: InputFormat = "auto",
) -> DataFrame:
    """Train and publish a model with its evaluation, and return each member's score and effect."""
    with publish(spark, output_folder) as run:
        population = open_population(input_folder, LABELLED_INPUTS, run, input_format)
        report_row_counts(population, LABELLED_INPUTS, run)
        return evaluate(*fit_uplift_model(population, run, rules, settings), run)
