"""Streaming app and web engagement features.

The jobs store daily rollups, and features are derived at read time. A row that advances a log's
latest date changes the features of every member, but only that row has to be written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.app import app_features, daily_sessions
from upliftspark.features.web import daily_visits, visit_count_aggregates, web_features
from upliftspark.sources.store import Store, Table
from upliftspark.streaming.connectors import create_store_writer

SESSION_DAYS = Table(
    "session_days",
    partition_by="date",
    keys=("member_id", "date"),
    merge={"sessions": "sum(sessions)"},
)


def _build_visit_days_table(rules: FeatureRules) -> Table:
    merge_exprs = {column: f"sum({column})" for column in visit_count_aggregates(rules)}
    return Table(
        "visit_days", partition_by="date", keys=("member_id", "date"), merge=merge_exprs
    )


def track_sessions(app_usage: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert daily session counts per member from each micro-batch of the app log."""

    def upsert_batch(store: Store, batch: DataFrame) -> None:
        store.upsert(SESSION_DAYS, daily_sessions(batch))

    return create_store_writer(app_usage, folder, upsert_batch)


def current_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read(SESSION_DAYS)


def current_app_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return app features over all data ingested by ``track_sessions``."""
    return app_features(current_daily_sessions(spark, folder))


def track_visits(
    web_visits: DataFrame, folder: str, rules: FeatureRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Tag each micro-batch of the web log and upsert daily visit counts per member."""

    def upsert_batch(store: Store, batch: DataFrame) -> None:
        store.upsert(_build_visit_days_table(rules), daily_visits(batch, rules))

    return create_store_writer(
        web_visits, folder, upsert_batch, settings=(rules.health_sites, rules.topics)
    )


def current_web_features(
    spark: SparkSession, folder: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return web features over all data ingested by ``track_visits``."""
    return web_features(
        Store(spark, folder).read(_build_visit_days_table(rules)), rules
    )
