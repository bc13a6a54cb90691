"""Estimate outreach treatment effects for a stream of members."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.matrix import (
    assemble_feature_matrix,
    build_log_feature_blocks,
)
from upliftspark.functions.sql import project
from upliftspark.models.base import ChurnModel
from upliftspark.operators.effects import EFFECT_COLUMNS, with_effects
from upliftspark.sources import files
from upliftspark.sources.schemas import SCORING_INPUTS, PopulationInputs
from upliftspark.sources.store import MEMBER_BUCKET_PARTITIONING, Store, Table
from upliftspark.sources.tables import read_inputs, get_table_path
from upliftspark.streaming.connectors import create_store_writer

MEMBER_EFFECTS = Table("member_effects")
LOG_FEATURES = Table("log_features", is_snapshot=True, **MEMBER_BUCKET_PARTITIONING)


def prepare_log_features(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    inputs: PopulationInputs = SCORING_INPUTS,
    rules: FeatureRules = DEFAULT_RULES,
) -> Store:
    """Store features for all members in the three static logs under the stream's ``folder``.

    Micro-batches never scan the logs, and each log's date range comes from the full log. A
    restart rereads the logs only if their files or the rules have changed.
    """
    _, *logs = inputs
    store = Store(spark, f"{folder}/prepared")
    fingerprint = files.fingerprint(
        spark, [get_table_path(data_dir, log.table) for log in logs]
    )
    if store.change_settings((rules, fingerprint)) or not store.has_table(LOG_FEATURES):
        blocks = build_log_feature_blocks(*read_inputs(spark, data_dir, logs), rules)
        store.append(
            LOG_FEATURES, reduce(lambda a, b: a.join(b, "member_id", "full"), blocks)
        )
        store.commit()
    return store


def score_member_stream(
    members: DataFrame,
    feature_store: Store,
    model: ChurnModel,
    folder: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append treatment effects for incoming members, zero-filling missing log features.

    Each micro-batch reads only the feature buckets for its members. The stream fails if the
    existing effects were computed with different rules or a different model.
    """

    def score_batch(store: Store, batch: DataFrame) -> None:
        matrix = assemble_feature_matrix(
            batch, [feature_store.look_up(LOG_FEATURES, batch, "member_id")], rules
        )
        effects = with_effects(matrix, model)
        store.append(MEMBER_EFFECTS, project(effects, "member_id", *EFFECT_COLUMNS))

    trees_repr = repr(model.to_ensemble(members.sparkSession).trees)
    return create_store_writer(
        members,
        folder,
        score_batch,
        (rules, hashlib.sha256(trees_repr.encode()).hexdigest()),
    )


def current_effects(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read(MEMBER_EFFECTS)
