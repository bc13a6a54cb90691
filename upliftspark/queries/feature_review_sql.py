"""DuckDB SQL for the feature review queries."""

from upliftspark.features.matrix import get_feature_names
from upliftspark.queries.evaluation_sql import (
    RANK_SUM_AUC,
    unpivot_features_sql,
    mid_rank_sql,
)
from upliftspark.queries.features_sql import (
    SCORING_FEATURE_MATRIX,
    TRAINING_FEATURE_MATRIX,
    tagged_visits_sql,
)

_LABELLED_VALUES = unpivot_features_sql(
    TRAINING_FEATURE_MATRIX, "member_id, churn, outreach"
)
_SCORING_VALUES = unpivot_features_sql(SCORING_FEATURE_MATRIX, "member_id")

FEATURE_SUMMARY = f"""
    SELECT feature, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           median(value) AS median_value, stddev_pop(value) AS std_value,
           avg((value = 0)::INT) AS zero_share, count(DISTINCT value) AS distinct_values
    FROM ({_LABELLED_VALUES}) GROUP BY feature"""

FEATURE_AUC_SCREEN = f"""
    SELECT feature, {RANK_SUM_AUC} AS auc, avg(value) FILTER (churn = 1) AS churner_mean,
           avg(value) FILTER (churn = 0) AS non_churner_mean
    FROM ({mid_rank_sql(_LABELLED_VALUES, "value", "feature")}) GROUP BY feature"""

FEATURE_CORRELATIONS = f"""
    WITH ranks AS MATERIALIZED (
        SELECT *, list_position({get_feature_names()}, feature) AS place
        FROM ({mid_rank_sql(_LABELLED_VALUES, "value", "feature")}))
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           nullif(corr(a.mid_rank, b.mid_rank), 'NaN') AS correlation
    FROM ranks AS a JOIN ranks AS b ON a.member_id = b.member_id AND a.place < b.place
    GROUP BY ALL"""

FEATURE_DRIFT = f"""
    SELECT feature, avg(value) FILTER (labelled = 1) AS labelled_mean,
           avg(value) FILTER (labelled = 0) AS scoring_mean, max(abs(gap)) AS ks_distance
    FROM (SELECT *, sum(labelled) OVER up_to / sum(labelled) OVER whole
                    - sum(1 - labelled) OVER up_to / sum(1 - labelled) OVER whole AS gap
          FROM (SELECT feature, value, 1 AS labelled FROM ({_LABELLED_VALUES})
                UNION ALL SELECT feature, value, 0 FROM ({_SCORING_VALUES}))
          WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
    GROUP BY feature"""

CHURN_BY_DIAGNOSIS = """
    SELECT icd_code, count(*) AS claim_count, count(DISTINCT member_id) AS members,
           count(DISTINCT member_id) FILTER (churn = 1) AS churners,
           churners / members AS churn_rate,
           members / (SELECT count(*) FROM churn_labels) AS prevalence,
           (icd_code IN ('E11.9', 'I10', 'Z71.3'))::INT AS is_priority
    FROM claims JOIN churn_labels USING (member_id)
    WHERE icd_code IS NOT NULL GROUP BY icd_code"""

CONTENT_REACH_BY_SITE = f"""
    SELECT coalesce(domain, '(none)') AS domain, coalesce(category, '(none)') AS category,
           count(*) AS visits, count(DISTINCT member_id) AS members,
           sum(is_diabetes_content)::BIGINT AS diabetes_visits,
           sum(is_hypertension_content)::BIGINT AS hypertension_visits,
           sum(is_nutrition_content)::BIGINT AS nutrition_visits,
           count(*) FILTER (
               is_diabetes_content + is_hypertension_content + is_nutrition_content = 0)
               AS untagged_visits
    FROM ({tagged_visits_sql("web_visits")}) GROUP BY 1, 2"""
