"""Common churn model interface. Inputs are matched by name and saved with the model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING, Protocol

from pyspark.sql import DataFrame, SparkSession

from upliftspark.errors import ModelError
from upliftspark.sources import files

if TYPE_CHECKING:
    from upliftspark.models.ensemble import TreeEnsemble

INPUT_NAMES_FILE = "input_names.txt"


class ChurnModel(Protocol):
    """A boosted tree model that predicts each member's churn probability."""

    inputs: Sequence[str]

    def score(self, members: DataFrame, output: str, **overrides: float) -> DataFrame:
        """Add churn probability as ``output``, with ``overrides`` held constant for all rows."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model and its ordered input names to a new directory."""

    def to_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        """Convert to a leaf-based ensemble that can be truncated and inspected tree by tree."""


def require_inputs(
    members: DataFrame, inputs: Sequence[str], overrides: Sequence[str] = ()
) -> None:
    available = {*members.columns, *overrides}
    missing = [name for name in inputs if name not in available]
    if missing:
        raise ModelError(f"The table to score lacks the model inputs {missing}")


def save_input_names(
    spark: SparkSession, model_dir: str, inputs: Sequence[str]
) -> None:
    files.create_text_atomically(
        spark,
        f"{model_dir}/{INPUT_NAMES_FILE}",
        "".join(f"{name}\n" for name in inputs),
    )


def load_input_names(spark: SparkSession, model_dir: str) -> tuple[str, ...]:
    return tuple(files.read_text(spark, f"{model_dir}/{INPUT_NAMES_FILE}").split())
