"""The uplift queries in DuckDB SQL."""

from upliftspark.queries.evaluation_sql import unpivot_features_sql
from upliftspark.queries.features_sql import TRAINING_FEATURE_MATRIX
from upliftspark.queries.targeting_sql import (
    TENURE_BAND,
    TREATMENT_EFFECTS,
    ranked_members_sql,
)

LABELLED_EFFECTS = f"""
    SELECT member_id, churn, outreach, cate, cate_percentage_points,
           row_number() OVER (ORDER BY cate DESC, member_id) AS rank
    FROM ({ranked_members_sql(f"SELECT * EXCLUDE (outreach, churn) FROM ({TRAINING_FEATURE_MATRIX})")})
    JOIN churn_labels USING (member_id)"""

EFFECT_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{population}' AS population, count(*) AS members, avg(cate) AS mean_cate,
           median(cate) AS median_cate, avg((cate > 0)::INT) AS positive_share
    FROM ({effects_sql})"""
    for population, effects_sql in (
        ("labelled", LABELLED_EFFECTS),
        ("scoring", TREATMENT_EFFECTS),
    )
)

EFFECT_HISTOGRAM = f"""
    WITH points AS MATERIALIZED (SELECT cate_percentage_points AS x FROM ({LABELLED_EFFECTS})),
    span AS (
        SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low,
               max(x) + if(min(x) = max(x), 0.5, 0) AS high, avg(x) AS overall_mean
        FROM points),
    bins AS (
        SELECT bin, low + (bin - 1) * ((high - low) / 50) AS lower_edge,
               if(bin = 50, high, low + bin * ((high - low) / 50)) AS upper_edge, overall_mean
        FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM span))
    SELECT bin, lower_edge, upper_edge, count(x) AS members, overall_mean
    FROM bins LEFT JOIN points ON x >= lower_edge AND (x < upper_edge OR bin = 50) GROUP BY ALL"""

CUMULATIVE_EFFECT = f"""
    SELECT rank, member_id, cate, sum(cate) OVER (ORDER BY rank) AS cumulative_cate
    FROM ({LABELLED_EFFECTS})"""

QINI_CURVE = f"""
    SELECT top_percent, count(*) FILTER (outreach = 1) AS contacted,
           count(*) FILTER (outreach = 0) AS controls,
           sum(churn * outreach)::BIGINT AS contacted_churners,
           sum(churn * (1 - outreach))::BIGINT AS control_churners, avg(cate) AS predicted_uplift,
           avg(churn) FILTER (outreach = 0) - avg(churn) FILTER (outreach = 1) AS observed_uplift,
           (control_churners * contacted - contacted_churners * controls) / nullif(controls, 0)
               AS qini
    FROM (SELECT *, unnest(range(1, 101))::INT AS top_percent FROM ({LABELLED_EFFECTS}))
    WHERE rank <= ceil((SELECT count(*) FROM churn_labels) * top_percent / 100)
    GROUP BY top_percent"""

OBSERVED_UPLIFT_BY_SEGMENT = f"""
    SELECT coalesce(band, 'all') AS tenure_band, coalesce(diagnosed, 'all') AS condition_group,
           count(*) FILTER (outreach = 1) AS contacted, count(*) FILTER (outreach = 0) AS controls,
           avg(churn) FILTER (outreach = 1) AS contacted_churn_rate,
           avg(churn) FILTER (outreach = 0) AS control_churn_rate,
           control_churn_rate - contacted_churn_rate AS observed_uplift
    FROM (SELECT churn, outreach, {TENURE_BAND} AS band,
                 if(member_id IN (SELECT member_id FROM claims
                                  WHERE icd_code IN ('E11.9', 'I10', 'Z71.3')),
                    'priority', 'other') AS diagnosed
          FROM churn_labels)
    GROUP BY CUBE (band, diagnosed)"""

OUTREACH_COVARIATE_BALANCE = f"""
    SELECT feature, avg(value) FILTER (outreach = 1) AS contacted_mean,
           avg(value) FILTER (outreach = 0) AS control_mean,
           (contacted_mean - control_mean) / nullif(sqrt(
               (var_pop(value) FILTER (outreach = 1)
                + var_pop(value) FILTER (outreach = 0)) / 2), 0) AS standardized_difference
    FROM ({unpivot_features_sql(TRAINING_FEATURE_MATRIX, "member_id, churn, outreach")})
    GROUP BY feature"""
