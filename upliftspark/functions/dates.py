"""Date arithmetic on timestamps without a time zone."""

from __future__ import annotations

from datetime import date, timedelta

from upliftspark.functions.sql import literal


def to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def on_or_before(timestamp: str, day: date) -> str:
    """Check whether a timestamp is on or before ``day``. Supports predicate pushdown."""
    return f"{timestamp} < TIMESTAMP_NTZ '{day + timedelta(days=1):%Y-%m-%d} 00:00:00'"


def whole_days_until(timestamp: str, end: date) -> str:
    """Count the 24-hour days from ``timestamp`` to the start of ``end``, rounded down.

    Twelve hours before the end gives 0 and twelve hours after gives -1. ``datediff`` alone would
    give 1 and 0, and ``timestampdiff`` rounds towards zero and depends on the session time zone.
    """
    past_midnight = f"{timestamp} > CAST({to_date(timestamp)} AS TIMESTAMP_NTZ)"
    return f"(datediff({literal(end)}, {to_date(timestamp)}) - CAST({past_midnight} AS BIGINT))"
