"""App engagement features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.features import activity
from upliftspark.functions.dates import to_date
from upliftspark.functions.sql import aggregate


def daily_sessions(app_usage: DataFrame) -> DataFrame:
    """Count sessions per member and day, including duplicates. Skip null IDs and timestamps."""
    sessions = app_usage.filter("member_id IS NOT NULL AND ts IS NOT NULL")
    return aggregate(
        sessions, "member_id", f"{to_date('ts')} AS date", sessions="count(*)"
    )


def app_features(rollup: DataFrame) -> DataFrame:
    """Compute eight features per member in ``daily_sessions``, including those not on a roster."""
    return aggregate(
        activity.with_reference_dates(rollup),
        "member_id",
        total_sessions="sum(sessions)",
        active_days="count(*)",
        avg_sessions_per_day="sum(sessions) / max(log.window_days)",
        pct_days_active="count(*) / max(log.window_days)",
        max_sessions_single_day="max(sessions)",
        days_since_last_session=activity.DAYS_SINCE_LAST_ACTIVITY,
        sessions_last_7d=activity.last_week_total("sessions"),
        week2_vs_week1_ratio=activity.trend("sessions"),
    )
