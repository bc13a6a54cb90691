"""Web activity and health content features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, FeatureRules
from upliftspark.features import activity
from upliftspark.functions.content import (
    matches_topic,
    to_search_bytes,
    url_category,
    url_host,
)
from upliftspark.functions.dates import to_date
from upliftspark.functions.numeric import flag, ratio_or_zero
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    is_in,
    project,
    with_columns,
)

VISIT_COLUMNS = ("member_id", "ts", "url")
_TEXT_COLUMNS = ("title", "description")


def tag_visits(web_visits: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Replace each visit's text with its host, category, two site flags and one flag per topic.

    Parsing is a separate projection so each text is lowercased once rather than once per keyword.
    Column pruning skips any derived columns the caller does not use.
    """
    parsed = project(
        web_visits,
        *VISIT_COLUMNS,
        domain=url_host("url"),
        category=url_category("url"),
        **{column: to_search_bytes(column) for column in _TEXT_COLUMNS},
    )
    return with_columns(
        parsed,
        is_own_site=flag(f"domain = {literal(rules.own_site)}"),
        is_health_content=flag(is_in("domain", rules.health_sites)),
        **{
            t.flag_column: flag(matches_topic(t, "category", _TEXT_COLUMNS))
            for t in rules.topics
        },
    ).drop(*_TEXT_COLUMNS)


def topic_visits(
    web_visits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Explode visits into one row per matching ``topic``, dropping visits with no match."""
    topics = array(
        f"IF({t.flag_column} = 1, {literal(t.name)}, NULL)" for t in rules.topics
    )
    exploded = project(
        tag_visits(web_visits, rules), *VISIT_COLUMNS, topic=f"explode({topics})"
    )
    return exploded.filter("topic IS NOT NULL")


def visit_count_aggregates(rules: FeatureRules = DEFAULT_RULES) -> dict[str, str]:
    """Return named aggregates over tagged visits. All are additive across groups and batches."""
    return {
        "visits": "count(*)",
        "health_visits": "sum(is_health_content)",
        "own_site_visits": "sum(is_own_site)",
        **{topic.visits_column: f"sum({topic.flag_column})" for topic in rules.topics},
    }


def daily_visits(
    web_visits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate visit counts by member and date.

    Null keys are kept: a visit without a timestamp still counts towards totals, and one without a
    member ID still affects the log's first or last date.
    """
    tagged = tag_visits(web_visits, rules)
    return aggregate(
        tagged, "member_id", f"{to_date('ts')} AS date", **visit_count_aggregates(rules)
    )


def build_content_features(
    web_visits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build only the time-independent features, which need one shuffle and no reference dates."""
    return aggregate(
        tag_visits(web_visits.filter("member_id IS NOT NULL"), rules),
        "member_id",
        total_web_visits="count(*)",
        health_content_pct="sum(is_health_content) / count(*)",
        **{topic.visits_column: f"sum({topic.flag_column})" for topic in rules.topics},
    )


def web_features(
    daily_counts: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build ten features per member in ``daily_visits``, including members not on a roster."""
    return aggregate(
        activity.with_reference_dates(daily_counts).filter("member_id IS NOT NULL"),
        "member_id",
        total_web_visits="sum(visits)",
        web_active_days="count(date)",
        health_content_pct="sum(health_visits) / sum(visits)",
        own_site_pct_of_health=ratio_or_zero(
            "sum(own_site_visits)", "sum(health_visits)"
        ),
        **{
            topic.visits_column: f"sum({topic.visits_column})" for topic in rules.topics
        },
        days_since_last_web_visit=activity.DAYS_SINCE_LAST_ACTIVITY,
        web_visits_last_7d=activity.last_week_total("visits"),
        web_week2_vs_week1_ratio=activity.trend("visits"),
    )
