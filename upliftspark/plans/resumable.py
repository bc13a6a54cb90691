"""Targeting in three checkpointed stages, so that a restart skips completed work."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from upliftspark.config import (
    DEFAULT_POLICY,
    DEFAULT_RULES,
    FeatureRules,
    TargetingPolicy,
)
from upliftspark.features.matrix import feature_matrix
from upliftspark.models.base import ChurnModel
from upliftspark.models.loading import load_model, locate_model
from upliftspark.operators.targeting import targeting_effects, with_weighted_uplift
from upliftspark.plans.ingest import InputFormat, input_paths, open_population
from upliftspark.plans.targeting import read_outreach_list, write_outreach_list
from upliftspark.sources import files
from upliftspark.sources.runs import Run, current_run, publish
from upliftspark.sources.schemas import SCORING_INPUTS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumableTargeting:
    """Targeting job split into three resumable stages: features, effects and list.

    A stage is complete only once it is published, and it is reused only if its fingerprint is
    unchanged. The fingerprint covers the input files and settings of the stage and its upstream
    stages. Changing the model reuses the features, and changing the cost also reuses the effects.
    """

    spark: SparkSession
    input_folder: str
    model_path: str
    output_folder: str
    rules: FeatureRules = DEFAULT_RULES
    policy: TargetingPolicy = DEFAULT_POLICY
    input_format: InputFormat = "auto"

    def run(self) -> DataFrame:
        """Run any incomplete or stale stages and return the published outreach list."""
        model_path = locate_model(self.spark, self.model_path)
        model = load_model(self.spark, model_path, self.rules)
        inputs = input_paths(
            self.spark, self.input_folder, SCORING_INPUTS, self.input_format
        )

        dependencies = [files.fingerprint(self.spark, inputs), self.rules]
        features_run = self._stage(
            f"{self.output_folder}/features", dependencies, self.write_features
        )

        dependencies.append(files.fingerprint(self.spark, [model_path]))
        effects_run = self._stage(
            f"{self.output_folder}/effects",
            dependencies,
            lambda run: self.write_effects(
                run, features_run.read_table("features"), model
            ),
        )

        dependencies.append(self.policy)
        list_run = self._stage(
            self.output_folder,
            dependencies,
            lambda run: self.write_list(run, effects_run.read_table("effects")),
        )
        return read_outreach_list(list_run)

    def write_features(self, run: Run) -> None:
        population = open_population(
            self.input_folder, SCORING_INPUTS, run, self.input_format
        )
        run.write_table("features", feature_matrix(population, self.rules))

    def write_effects(self, run: Run, matrix: DataFrame, model: ChurnModel) -> None:
        run.write_table("effects", targeting_effects(matrix, model))

    def write_list(self, run: Run, effects: DataFrame) -> None:
        scored = with_weighted_uplift(effects, self.policy.weights)
        write_outreach_list(scored, self.policy.cost_per_member, run)

    def _stage(
        self, output: str, dependencies: list, write: Callable[[Run], None]
    ) -> Run:
        fingerprint = hashlib.sha256(repr(dependencies).encode()).hexdigest()
        completed_run = current_run(self.spark, output, fingerprint)
        if completed_run:
            logger.info("Reusing %s", completed_run.folder)
            return completed_run
        with publish(self.spark, output, fingerprint) as run:
            write(run)
        return run
