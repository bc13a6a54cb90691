"""Streaming web visits about priority conditions, and the care gaps that they close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features.care_gaps import build_gap_events
from upliftspark.features.web import topic_visits
from upliftspark.functions.sql import with_columns
from upliftspark.operators.skew import with_roster_flag
from upliftspark.runtime import cached
from upliftspark.sources.store import Store, Table
from upliftspark.streaming.connectors import create_store_writer

TOPIC_VISITS = Table("topic_visits", partition_by="topic")
CARE_GAPS = Table(
    "care_gaps",
    keys=("member_id", "condition_name"),
    merge={
        "claim_count": "sum(claim_count)",
        "first_diagnosis": "min(first_diagnosis)",
        "topic_visits": "sum(topic_visits)",
    },
)


def track_topic_visits(
    web_visits: DataFrame,
    roster: DataFrame,
    folder: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append one row per visit and priority topic, flagged for membership in a static roster."""

    def append_batch(store: Store, batch: DataFrame) -> None:
        with cached(batch) as visits:
            store.append(TOPIC_VISITS, with_roster_flag(visits, roster))

    return create_store_writer(
        topic_visits(web_visits, rules), folder, append_batch, settings=rules.topics
    )


def current_topic_visits(spark: SparkSession, folder: str) -> DataFrame:
    return Store(spark, folder).read(TOPIC_VISITS)


def track_care_gaps(
    claims: DataFrame,
    web_visits: DataFrame,
    folder: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Upsert claims and topic visits per member and condition, from two streams.

    Uses a union instead of a stream-stream join. Visits are stored even before any diagnosis, so
    arrival order does not matter and no log rows are buffered in join state.
    """

    def upsert_batch(store: Store, batch: DataFrame) -> None:
        store.upsert(CARE_GAPS, batch)

    events = build_gap_events(claims, web_visits, rules)
    return create_store_writer(events, folder, upsert_batch, settings=rules.conditions)


def current_care_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's diagnosed conditions, flagging those with no topic visits as gaps."""
    diagnosed = Store(spark, folder).read(CARE_GAPS).filter("claim_count > 0")
    return with_columns(diagnosed, gap_open="topic_visits = 0").drop("claim_count")
