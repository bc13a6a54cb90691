"""Test feature engineering against hand-calculated values for five members."""

from dataclasses import replace
from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.samples import make_source_df
from upliftspark.config import DEFAULT_RULES, Condition, Topic
from upliftspark.features.matrix import feature_matrix, get_feature_names
from upliftspark.features.tenure import with_tenure
from upliftspark.features.web import tag_visits
from upliftspark.plans.snapshots import backfill_features
from upliftspark.sources.schemas import LABELLED_INPUTS, SCORING_INPUTS, Population
from upliftspark.sources.tables import read_input, write_table

# Member 4 has no events. Member 99 is not in the roster but determines the latest app usage date.
ROSTER = [
    (1, "2024-07-14", 0, 1),
    (2, "2025-06-14", 1, 0),
    (3, "2025-06-13", 0, 0),
    (4, "2024-07-15", 1, 1),
    (5, "2025-07-14 12:00", 0, 0),
]
APP_USAGE = [
    (1, "2025-07-01 08:00"),
    (1, "2025-07-01 20:00"),
    (1, "2025-07-07 23:59:59.999999"),
    (1, "2025-07-08 00:00"),
    (2, "2025-07-10 09:00"),
    (3, "2025-07-02 09:00"),
    (3, None),
    (99, "2025-07-14 12:00"),
    (None, "2025-07-20 12:00"),
]
CLAIMS = [
    (1, "2025-01-01", "E11.9"),
    (1, "2025-05-01", "I10"),
    (1, "2025-06-14", "Z71.3"),
    (2, "2025-06-13", "E11.9"),
    (2, "2025-06-13", "E11.9"),
    (2, "2025-05-01", "I10"),
    (3, "2025-07-14", None),
    (5, "2025-07-13 12:00", "E11.9"),
    (5, "2025-07-20", "Z71.3"),
]
WEB_VISITS = [
    (1, "2025-07-01 10:00", "https://own.example/diabetes/1", None, None),
    (
        1,
        "2025-07-08 10:00",
        "https://care.example/heart/2",
        "BLOOD PRESSURE",
        "Two diets compared",
    ),
    (1, "2025-07-14 10:00", "https://news.example/weight/3", "Weekend news", None),
    (2, "2025-07-03 10:00", "https://www.own.example/tech/4", "Know your HBA1C", None),
    (2, "2025-07-03 11:00", "https://own.example/hypertension", None, None),
    (3, "2025-07-09 10:00", "https://own.example", None, None),
    (3, None, None, None, None),
]
EXPECTED = {
    "total_sessions": [4, 1, 1, 0, 0],
    "active_days": [3, 1, 1, 0, 0],
    "avg_sessions_per_day": [4 / 14, 1 / 14, 1 / 14, 0, 0],
    "pct_days_active": [3 / 14, 1 / 14, 1 / 14, 0, 0],
    "max_sessions_single_day": [2, 1, 1, 0, 0],
    "days_since_last_session": [6, 4, 12, 0, 0],
    "sessions_last_7d": [1, 1, 0, 0, 0],
    "week2_vs_week1_ratio": [1 / 3, 0, 0, 0, 0],
    "days_since_signup": [365, 30, 31, 364, -1],
    "is_new_member": [0, 1, 0, 0, 1],
    "is_mature_member": [1, 0, 0, 0, 0],
    "total_claims": [3, 3, 1, 0, 2],
    "distinct_diagnoses": [3, 2, 0, 0, 2],
    "has_diabetes": [1, 1, 0, 0, 1],
    "has_hypertension": [1, 1, 0, 0, 0],
    "has_dietary_counsel": [1, 0, 0, 0, 1],
    "has_priority_condition": [1, 1, 0, 0, 1],
    "num_priority_conditions": [3, 0, 0, 0, 0],
    "days_since_recent_diagnosis": [30, 31, 0, 0, -6],
    "has_recent_diagnosis": [1, 0, 1, 0, 1],
    "days_since_first_diagnosis": [194, 74, 0, 0, 0],
    "total_web_visits": [3, 2, 2, 0, 0],
    "web_active_days": [3, 1, 1, 0, 0],
    "health_content_pct": [2 / 3, 1 / 2, 0, 0, 0],
    "own_site_pct_of_health": [1 / 2, 1, 0, 0, 0],
    "diabetes_content_visits": [1, 1, 0, 0, 0],
    "hypertension_content_visits": [1, 0, 0, 0, 0],
    "nutrition_content_visits": [2, 0, 0, 0, 0],
    "days_since_last_web_visit": [0, 11, 5, 0, 0],
    "web_visits_last_7d": [2, 0, 1, 0, 0],
    "web_week2_vs_week1_ratio": [2, 0, 0, 0, 0],
    "has_diabetes_no_diabetes_content": [0, 0, 0, 0, 1],
    "has_hypertension_no_hypertension_content": [0, 1, 0, 0, 0],
    "has_dietary_counsel_no_nutrition_content": [0, 0, 0, 0, 1],
    "priority_condition_low_health_content": [0, 0, 0, 0, 1],
    "app_and_web_declining": [0, 1, 1, 1, 1],
    "content_alignment_score": [1, 1, 0, 0, 0],
    "sessions_per_active_day": [1, 1 / 2, 1 / 2, 0, 0],
    "recent_engagement_share": [1 / 5, 1 / 2, 0, 0, 0],
}


@pytest.fixture
def population(spark) -> Population:
    records = (ROSTER, APP_USAGE, CLAIMS, WEB_VISITS)
    return Population(
        *(
            make_source_df(spark, *pair)
            for pair in zip(LABELLED_INPUTS, records, strict=True)
        )
    )


def collect_features(features_df) -> dict[str, list]:
    return features_df.orderBy("member_id").drop("member_id").toArrow().to_pydict()


def test_feature_matrix_has_expected_values_and_column_order(population):
    features = collect_features(feature_matrix(population))
    assert list(features) == list(EXPECTED) == get_feature_names()
    assert features == EXPECTED


def test_features_do_not_depend_on_partitioning(population, as_on_a_cluster):
    repartitioned = Population(*(df.repartition(5) for df in population))
    assert collect_features(feature_matrix(repartitioned)) == EXPECTED


def test_count_each_condition_changes_condition_count_and_alignment_score(population):
    rules = replace(DEFAULT_RULES, count_each_condition=True)
    assert collect_features(feature_matrix(population, rules)) == EXPECTED | {
        "num_priority_conditions": [3, 2, 0, 0, 2],
        "content_alignment_score": [1, 1 / 3, 0, 0, 0],
    }


def test_custom_conditions_change_feature_columns(population):
    heart = Condition(
        "heart", "I10", Topic("cardio", keywords=(), categories=("heart",))
    )
    features = collect_features(
        feature_matrix(population, replace(DEFAULT_RULES, conditions=(heart,)))
    )
    assert features["cardio_content_visits"] == [1, 0, 0, 0, 0]
    assert features["has_heart_no_cardio_content"] == [0, 1, 0, 0, 0]
    assert "has_diabetes" not in features


def test_tenure_floors_elapsed_days_across_dst_transition(spark):
    signups = [
        (1, "2025-03-09 12:00"),
        (2, "2025-03-10 12:00"),
        (3, "2025-03-09 02:30"),
        (4, "2025-03-09 00:00"),
        (5, "2025-03-08 00:00:00.000001"),
        (6, None),
    ]
    rules = replace(DEFAULT_RULES, observation_end=date(2025, 3, 10))
    members_df = with_tenure(
        make_source_df(spark, SCORING_INPUTS.roster, signups), rules
    )
    assert_same_rows(
        members_df.select("member_id", "days_since_signup", "is_new_member"),
        [(1, 0, 1), (2, -1, 1), (3, 0, 1), (4, 1, 1), (5, 1, 1), (6, 0, 0)],
    )


def test_read_input_casts_roster_to_schema_and_drops_extra_columns(spark, folder):
    raw_df = spark.sql(
        "SELECT 'x' AS note, DATE '2025-07-04' AS signup_date, 7 AS member_id"
    )
    write_table(raw_df, folder, SCORING_INPUTS.roster.table)
    roster_df = read_input(spark, folder, SCORING_INPUTS.roster)
    assert roster_df.dtypes == list(SCORING_INPUTS.roster.columns.items())
    assert with_tenure(roster_df).first().days_since_signup == 10


def test_url_parts_require_trailing_slash_and_match_exactly(spark):
    expected = [
        ("https://own.example/a/1", "own.example", "a", 1),
        ("https://own.example/a", "own.example", None, 1),
        ("https://own.example", None, None, 0),
        ("HTTPS://own.example/a/", None, None, 0),
        (" http://own.example:80/A/", "own.example:80", "A", 0),
        ("https://x.example//?u=https://care.example/b/", "x.example", "b", 0),
        (None, None, None, 0),
    ]
    visits_df = make_source_df(
        spark,
        SCORING_INPUTS.web_visits,
        [(1, None, row[0], None, None) for row in expected],
    )
    url_parts_df = tag_visits(visits_df).select(
        "url", "domain", "category", "is_health_content"
    )
    assert_same_rows(url_parts_df, expected)


def test_keywords_match_substrings_within_but_not_across_fields(spark):
    cases = [
        ("blood", " sugar", 0),
        ("blood\N{NO-BREAK SPACE}sugar", None, 0),
        (None, "ü" * 50_000 + "preDIABETES", 1),
        ("", "", 0),
    ]
    records = [
        (member_id, None, None, *case[:2]) for member_id, case in enumerate(cases)
    ]
    tagged_df = tag_visits(make_source_df(spark, SCORING_INPUTS.web_visits, records))
    assert_same_rows(
        tagged_df.select("member_id", "is_diabetes_content"),
        [(member_id, case[2]) for member_id, case in enumerate(cases)],
    )


def test_keywords_support_sql_special_characters(spark):
    topic = Topic("gut", keywords=("Crohn's", "a\\b"), categories=())
    rules = replace(DEFAULT_RULES, conditions=(Condition("gut", "K50", topic),))
    titles = {1: "CROHN'S diary", 2: "a\\b", 3: "crohns"}
    records = [
        (member_id, None, None, title, None) for member_id, title in titles.items()
    ]
    tagged_df = tag_visits(
        make_source_df(spark, SCORING_INPUTS.web_visits, records), rules
    )
    assert_same_rows(
        tagged_df.select("member_id", "is_gut_content"), [(1, 1), (2, 1), (3, 0)]
    )


def test_backfill_excludes_future_rows_and_overwrites_only_requested_dates(
    population, folder
):
    early, late = date(2025, 7, 7), date(2025, 7, 10)
    columns = ("as_of", "member_id", "total_sessions", "days_since_last_session")
    initial_df = backfill_features(population, [early, late], folder).filter(
        "member_id < 3"
    )
    assert_same_rows(
        initial_df.select(*columns),
        [(early, 1, 3, 0), (early, 2, 0, 0), (late, 1, 4, 2), (late, 2, 1, 0)],
    )

    filtered_population = population._replace(
        roster=population.roster.filter("member_id = 2")
    )
    rerun_df = backfill_features(filtered_population, [late], folder).filter(
        "member_id < 3"
    )
    assert_same_rows(
        rerun_df.select(*columns), [(early, 1, 3, 0), (early, 2, 0, 0), (late, 2, 1, 0)]
    )
    assert {path for path in initial_df.inputFiles() if str(early) in path} <= set(
        rerun_df.inputFiles()
    )

    empty_population = population._replace(roster=population.roster.limit(0))
    assert_same_rows(
        backfill_features(empty_population, [late], folder).select("as_of").distinct(),
        [(early,)],
    )
