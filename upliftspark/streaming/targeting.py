"""Keep the outreach list up to date from streaming rollups, without rescanning the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.claims import claims_features, diagnoses
from upliftspark.features.matrix import assemble_feature_matrix
from upliftspark.plans.incremental import DIAGNOSES
from upliftspark.sources.store import Store
from upliftspark.streaming.connectors import create_store_writer
from upliftspark.streaming.engagement import current_app_features, current_web_features


def track_diagnoses(claims: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert member diagnoses from each micro-batch of claims."""

    def upsert_batch(store: Store, batch: DataFrame) -> None:
        store.upsert(DIAGNOSES, diagnoses(batch))

    return create_store_writer(claims, folder, upsert_batch)


def build_current_feature_matrix(
    roster: DataFrame, folder: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build the roster's feature matrix from the three streaming rollups under ``folder``.

    Expects the output of ``track_sessions`` in ``sessions``, ``track_diagnoses`` in ``diagnoses``
    and ``track_visits`` in ``visits``. Tagging page text dominates the cost of building a matrix,
    and runs only once per visit regardless of how often the outreach list is refreshed.
    """
    spark = roster.sparkSession
    blocks = [
        current_app_features(spark, f"{folder}/sessions"),
        claims_features(Store(spark, f"{folder}/diagnoses").read(DIAGNOSES), rules),
        current_web_features(spark, f"{folder}/visits", rules),
    ]
    return assemble_feature_matrix(roster, blocks, rules)
