"""Retention analytics on Spark: rank members for outreach and size the contact list."""

from upliftspark.config import (
    Budget,
    Condition,
    CsvRules,
    FeatureRules,
    PriorityWeights,
    TargetingPolicy,
    Topic,
    TrainingSettings,
    TrialDesign,
)
from upliftspark.errors import InputError, ModelError
from upliftspark.features.matrix import feature_matrix
from upliftspark.models.loading import load_model
from upliftspark.plans.full_run import run_training_and_targeting
from upliftspark.plans.ingest import load_exports
from upliftspark.plans.resumable import ResumableTargeting
from upliftspark.plans.targeting import run_shortlist, run_targeting
from upliftspark.plans.training import run_training
from upliftspark.plans.trial import evaluate_trial, plan_trial
from upliftspark.runtime import build_session
from upliftspark.sources.runs import current_run
from upliftspark.sources.schemas import Population

__all__ = [
    "Budget",
    "Condition",
    "CsvRules",
    "FeatureRules",
    "InputError",
    "ModelError",
    "Population",
    "PriorityWeights",
    "ResumableTargeting",
    "TargetingPolicy",
    "Topic",
    "TrainingSettings",
    "TrialDesign",
    "build_session",
    "current_run",
    "evaluate_trial",
    "feature_matrix",
    "load_exports",
    "load_model",
    "plan_trial",
    "run_shortlist",
    "run_targeting",
    "run_training",
    "run_training_and_targeting",
]
