"""DuckDB SQL for the feature queries, using the default rules.

The SQL builders take their source tables as arguments so both populations share one definition.
"""

OBSERVATION_END = "2025-07-14"

APP_COLUMNS = """total_sessions active_days avg_sessions_per_day pct_days_active
    max_sessions_single_day days_since_last_session sessions_last_7d week2_vs_week1_ratio""".split()
CLAIMS_COLUMNS = """total_claims distinct_diagnoses has_diabetes has_hypertension
    has_dietary_counsel has_priority_condition num_priority_conditions days_since_recent_diagnosis
    has_recent_diagnosis days_since_first_diagnosis""".split()
WEB_COLUMNS = (
    """total_web_visits web_active_days health_content_pct own_site_pct_of_health
    diabetes_content_visits hypertension_content_visits nutrition_content_visits
    days_since_last_web_visit web_visits_last_7d web_week2_vs_week1_ratio""".split()
)

CONDITION_NAME = """CASE icd_code WHEN 'E11.9' THEN 'diabetes' WHEN 'I10' THEN 'hypertension'
                                  WHEN 'Z71.3' THEN 'dietary_counsel' END"""


def days_until_sql(time_column: str, end: str = OBSERVATION_END) -> str:
    return f"floor((epoch_us(TIMESTAMP '{end}') - epoch_us({time_column})) / 86400e6)::BIGINT"


def _flag_sql(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def _topic_flag_sql(keywords: str, categories: str) -> str:
    predicates = (
        f"regexp_matches(lower({column}), '{keywords}')"
        for column in ("title", "description")
    )
    return _flag_sql(" OR ".join([*predicates, f"category IN ({categories})"]))


def _coalesce_to_zero_sql(columns: list[str]) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns)


def tagged_visits_sql(web_table: str) -> str:
    # Health site domains, and the keywords and URL categories for each topic.
    health_sites = "'own.example', 'care.example', 'clinic.example', 'vitals.example'"
    diabetes_flag = _topic_flag_sql(
        "diabetes|hba1c|blood glucose|glycemic|blood sugar", "'diabetes'"
    )
    hypertension_flag = _topic_flag_sql("hypertension|blood pressure", "'hypertension'")
    nutrition_flag = _topic_flag_sql(
        "nutrition|mediterranean|fiber|diet|recipes", "'nutrition', 'recipes', 'weight'"
    )
    return f"""
        SELECT member_id, ts, url, domain, category,
               {_flag_sql("domain = 'own.example'")} AS is_own_site,
               {_flag_sql(f"domain IN ({health_sites})")} AS is_health_content,
               {diabetes_flag} AS is_diabetes_content,
               {hypertension_flag} AS is_hypertension_content,
               {nutrition_flag} AS is_nutrition_content
        FROM (SELECT *, nullif(regexp_extract(url, 'https?://([^/]+)/', 1), '') AS domain,
                     nullif(regexp_extract(url, 'https?://[^/]+/([^/]+)/', 1), '') AS category
              FROM {web_table})"""


def app_features(app_table: str) -> str:
    return f"""
        SELECT member_id, count(*) AS total_sessions, count(DISTINCT day) AS active_days,
               count(*) / max(last_day - first_day + 1) AS avg_sessions_per_day,
               count(DISTINCT day) / max(last_day - first_day + 1) AS pct_days_active,
               max(same_day) AS max_sessions_single_day,
               max(last_day) - max(day) AS days_since_last_session,
               count(*) FILTER (last_day - day < 7) AS sessions_last_7d,
               coalesce(count(*) FILTER (day - first_day >= 7)
                        / nullif(count(*) FILTER (day - first_day < 7), 0), 0)
                   AS week2_vs_week1_ratio
        FROM (SELECT member_id, ts::DATE AS day,
                     min(ts::DATE) OVER () AS first_day, max(ts::DATE) OVER () AS last_day,
                     count(*) OVER (PARTITION BY member_id, ts::DATE) AS same_day
              FROM {app_table} WHERE member_id IS NOT NULL AND ts IS NOT NULL)
        GROUP BY member_id"""


def tenure_features(roster_table: str, end: str = OBSERVATION_END) -> str:
    days = days_until_sql("signup_date", end)
    return f"""
        SELECT *, coalesce({days}, 0) AS days_since_signup,
               {_flag_sql(f"{days} <= 30")} AS is_new_member,
               {_flag_sql(f"{days} >= 365")} AS is_mature_member
        FROM {roster_table}"""


def claims_features(claims_table: str, end: str = OBSERVATION_END) -> str:
    days = days_until_sql("diagnosis_date", end)
    is_priority = "icd_code IN ('E11.9', 'I10', 'Z71.3')"
    return f"""
        SELECT member_id, count(*) AS total_claims, count(DISTINCT icd_code) AS distinct_diagnoses,
               {_flag_sql("bool_or(icd_code = 'E11.9')")} AS has_diabetes,
               {_flag_sql("bool_or(icd_code = 'I10')")} AS has_hypertension,
               {_flag_sql("bool_or(icd_code = 'Z71.3')")} AS has_dietary_counsel,
               {_flag_sql(f"bool_or({is_priority})")} AS has_priority_condition,
               if(count(DISTINCT icd_code) FILTER ({is_priority}) = 3, 3, 0)
                   AS num_priority_conditions,
               coalesce(min({days}), 0) AS days_since_recent_diagnosis,
               {_flag_sql(f"min({days}) <= 30")} AS has_recent_diagnosis,
               coalesce(max({days}), 0) AS days_since_first_diagnosis
        FROM {claims_table} WHERE member_id IS NOT NULL GROUP BY member_id"""


def web_features(web_table: str) -> str:
    return f"""
        SELECT member_id, count(*) AS total_web_visits, count(DISTINCT day) AS web_active_days,
               sum(is_health_content) / count(*) AS health_content_pct,
               coalesce(sum(is_own_site) / nullif(sum(is_health_content), 0), 0)
                   AS own_site_pct_of_health,
               sum(is_diabetes_content)::BIGINT AS diabetes_content_visits,
               sum(is_hypertension_content)::BIGINT AS hypertension_content_visits,
               sum(is_nutrition_content)::BIGINT AS nutrition_content_visits,
               coalesce(max(last_day) - max(day), 0) AS days_since_last_web_visit,
               count(*) FILTER (last_day - day < 7) AS web_visits_last_7d,
               coalesce(count(*) FILTER (day - first_day >= 7)
                        / nullif(count(*) FILTER (day - first_day < 7), 0), 0)
                   AS web_week2_vs_week1_ratio
        FROM (SELECT *, ts::DATE AS day,
                     min(ts::DATE) OVER () AS first_day, max(ts::DATE) OVER () AS last_day
              FROM ({tagged_visits_sql(web_table)}))
        WHERE member_id IS NOT NULL GROUP BY member_id"""


def feature_matrix(
    roster_table: str,
    app_table: str,
    claims_table: str,
    web_table: str,
    end: str = OBSERVATION_END,
) -> str:
    return f"""
        SELECT *,
               (has_diabetes = 1 AND diabetes_content_visits = 0)::INT
                   AS has_diabetes_no_diabetes_content,
               (has_hypertension = 1 AND hypertension_content_visits = 0)::INT
                   AS has_hypertension_no_hypertension_content,
               (has_dietary_counsel = 1 AND nutrition_content_visits = 0)::INT
                   AS has_dietary_counsel_no_nutrition_content,
               (has_priority_condition = 1 AND health_content_pct < 0.5)::INT
                   AS priority_condition_low_health_content,
               (week2_vs_week1_ratio < 1 AND web_week2_vs_week1_ratio < 1)::INT
                   AS app_and_web_declining,
               (has_diabetes * diabetes_content_visits
                + has_hypertension * hypertension_content_visits
                + has_dietary_counsel * nutrition_content_visits) / (num_priority_conditions + 1)
                   AS content_alignment_score,
               total_sessions / (active_days + 1) AS sessions_per_active_day,
               sessions_last_7d / (total_sessions + 1) AS recent_engagement_share
        FROM (SELECT member_id, {_coalesce_to_zero_sql(APP_COLUMNS)},
                     days_since_signup, is_new_member, is_mature_member,
                     {_coalesce_to_zero_sql(CLAIMS_COLUMNS)}, {_coalesce_to_zero_sql(WEB_COLUMNS)}
              FROM ({tenure_features(roster_table, end)})
              LEFT JOIN ({app_features(app_table)}) USING (member_id)
              LEFT JOIN ({claims_features(claims_table, end)}) USING (member_id)
              LEFT JOIN ({web_features(web_table)}) USING (member_id))"""


def scoring_snapshot_sql(as_of: str) -> str:
    return feature_matrix(
        f"(FROM scoring_members WHERE signup_date IS NULL OR signup_date::DATE <= '{as_of}')",
        f"(FROM scoring_app_usage WHERE ts::DATE <= '{as_of}')",
        f"(FROM scoring_claims WHERE diagnosis_date::DATE <= '{as_of}')",
        f"(FROM scoring_web_visits WHERE ts::DATE <= '{as_of}')",
        end=as_of,
    )


TRAINING_FEATURE_MATRIX = f"""
    SELECT features.*, outreach, churn
    FROM ({feature_matrix("churn_labels", "app_usage", "claims", "web_visits")}) AS features
    JOIN churn_labels USING (member_id)"""

SCORING_FEATURE_MATRIX = feature_matrix(
    "scoring_members", "scoring_app_usage", "scoring_claims", "scoring_web_visits"
)

FEATURE_BACKFILL = " UNION ALL ".join(
    f"SELECT DATE '{as_of}' AS as_of, * FROM ({scoring_snapshot_sql(as_of)})"
    for as_of in ("2025-07-08", "2025-07-11", "2025-07-14")
)

LOG_DATE_RANGES = " UNION ALL ".join(
    f"""
    SELECT '{log}' AS log_name, min(ts)::DATE AS first_date, max(ts)::DATE AS last_date,
           last_date - first_date + 1 AS window_days,
           first_date + 6 AS first_week_end, last_date - 6 AS last_7d_start
    FROM {log} WHERE {predicate}"""
    for log, predicate in {
        "app_usage": "member_id IS NOT NULL",
        "scoring_app_usage": "member_id IS NOT NULL",
        "web_visits": "true",
        "scoring_web_visits": "true",
    }.items()
)

DAILY_SESSIONS = """
    SELECT member_id, ts::DATE AS date, count(*) AS sessions
    FROM app_usage WHERE member_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

APP_FEATURES = app_features("app_usage")

TENURE_FEATURES = f"""
    SELECT member_id, days_since_signup, is_new_member, is_mature_member, churn, outreach
    FROM ({tenure_features("churn_labels")})"""

CLAIMS_FEATURES = claims_features("claims")

URL_PARTS = f"""
    SELECT member_id, ts, url, domain, category, is_own_site, is_health_content
    FROM ({tagged_visits_sql("web_visits")})"""

VISIT_TOPICS = f"""
    SELECT member_id, ts, url, is_diabetes_content, is_hypertension_content, is_nutrition_content
    FROM ({tagged_visits_sql("web_visits")})"""

WEB_FEATURES = web_features("web_visits")

INTERACTION_FEATURES = f"""
    SELECT member_id, has_diabetes_no_diabetes_content, has_hypertension_no_hypertension_content,
           has_dietary_counsel_no_nutrition_content, priority_condition_low_health_content,
           app_and_web_declining, content_alignment_score, sessions_per_active_day,
           recent_engagement_share
    FROM ({TRAINING_FEATURE_MATRIX})"""

PRIORITY_CONDITION_COUNTS = f"""
    SELECT member_id, has_diabetes + has_hypertension + has_dietary_counsel AS condition_count,
           num_priority_conditions,
           (content_alignment_score * (num_priority_conditions + 1))::BIGINT AS aligned_visits,
           aligned_visits / (condition_count + 1) AS true_alignment_score, content_alignment_score
    FROM ({TRAINING_FEATURE_MATRIX})"""

CARE_GAP_MEMBERS = f"""
    SELECT member_id, {CONDITION_NAME} AS condition_name, count(*) AS claim_count,
           max(diagnosis_date) AS last_diagnosis, total_web_visits
    FROM scoring_claims JOIN ({SCORING_FEATURE_MATRIX}) USING (member_id)
    WHERE (icd_code = 'E11.9' AND diabetes_content_visits = 0)
       OR (icd_code = 'I10' AND hypertension_content_visits = 0)
       OR (icd_code = 'Z71.3' AND nutrition_content_visits = 0)
    GROUP BY ALL"""
