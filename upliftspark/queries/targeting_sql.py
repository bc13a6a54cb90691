"""The targeting queries in DuckDB SQL. Knee detection evaluates every point on the curve."""

from upliftspark.queries.evaluation_sql import churn_probability_sql
from upliftspark.queries.features_sql import (
    SCORING_FEATURE_MATRIX,
    days_until_sql,
    feature_matrix,
    scoring_snapshot_sql,
)
from upliftspark.queries.inputs_sql import LOAD_SCORING_CSV

TENURE_BAND = f"""CASE WHEN signup_date IS NULL THEN 'unknown'
                       WHEN {days_until_sql("signup_date")} <= 30 THEN 'new'
                       WHEN {days_until_sql("signup_date")} >= 365 THEN 'mature'
                       ELSE 'established' END"""


def ranked_members_sql(features_sql: str) -> str:
    """Build SQL that ranks all members of a feature matrix, with the 12 outreach list columns."""
    control_sql = churn_probability_sql(
        "SELECT *, 0 AS outreach FROM matrix", "churn_prob_no_outreach"
    )
    treated_sql = churn_probability_sql(
        "SELECT *, 1 AS outreach FROM matrix", "churn_prob_with_outreach"
    )
    return f"""
        WITH matrix AS MATERIALIZED ({features_sql})
        SELECT *, row_number() OVER (ORDER BY weighted_uplift DESC, member_id) AS rank
        FROM (SELECT member_id, churn_prob_no_outreach, churn_prob_with_outreach,
                     churn_prob_no_outreach - churn_prob_with_outreach AS cate,
                     100 * cate AS cate_percentage_points, priorities.* EXCLUDE (member_id),
                     cate * priority_score * churn_prob_no_outreach AS weighted_uplift
              FROM ({_priority_scores_sql("FROM matrix")}) AS priorities
              JOIN ({control_sql}) USING (member_id) JOIN ({treated_sql}) USING (member_id))"""


def _priority_scores_sql(features_sql: str) -> str:
    return f"""
        SELECT *, 2e0 * has_priority_condition + 1.5e0 * health_content_pct + tenure_norm
                      AS priority_score
        FROM (SELECT member_id, days_since_signup, has_priority_condition, health_content_pct,
                     coalesce(days_since_signup / nullif(max(days_since_signup) OVER (), 0), 0)
                         AS tenure_norm
              FROM ({features_sql}))"""


def _with_knee_sql(members_sql: str) -> str:
    """Build SQL that adds the cumulative net value curve and its knee point per scenario.

    The input must have ``scenario``, ``rank`` and ``net_value`` columns.
    """
    return f"""
        WITH curve AS (
            SELECT *, sum(net_value) OVER (PARTITION BY scenario ORDER BY rank) AS y
            FROM ({members_sql})),
        scaled AS (
            SELECT *, count(*) OVER whole AS n,
                   (y - min(y) OVER whole) / nullif(max(y) OVER whole - min(y) OVER whole, 0)
                       - (rank - 1) / nullif(count(*) OVER whole - 1, 0) AS d
            FROM curve WINDOW whole AS (PARTITION BY scenario)),
        knees AS (
            SELECT scenario,
                   coalesce(max(d) - max_by(d, rank) > 1 / (max(n) - 1), false) AS knee_found,
                   if(knee_found, last(rank ORDER BY d, rank), max(n)) AS outreach_size
            FROM scaled GROUP BY scenario)
        FROM scaled JOIN knees USING (scenario)"""


def _cost_scenarios_sql(features_sql: str, costs: str) -> str:
    return _with_knee_sql(
        f"""
        SELECT *, weighted_uplift - scenario AS net_value
        FROM (SELECT *, unnest([{costs}]::DOUBLE[]) AS scenario FROM ({ranked_members_sql(features_sql)}))"""
    )


def _outreach_list_sql(features_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (scenario, net_value, y, n, d, knee_found, outreach_size)
        FROM ({_cost_scenarios_sql(features_sql, "0")}) WHERE rank <= outreach_size"""


_RANKED = ranked_members_sql(SCORING_FEATURE_MATRIX)
_RANKED_WITH_CUTOFF = _cost_scenarios_sql(SCORING_FEATURE_MATRIX, "0")

OUTREACH_TARGETING = _outreach_list_sql(SCORING_FEATURE_MATRIX)

_CSV_FEATURE_MATRIX = feature_matrix(
    """(SELECT member_id, first(ts ORDER BY file_id DESC, ts DESC NULLS LAST) AS signup_date
        FROM delivered WHERE file_name = 'test/test_members.csv' AND member_id IS NOT NULL
        GROUP BY member_id)""",
    "(FROM delivered WHERE file_name = 'test/test_app_usage.csv')",
    "(SELECT *, ts AS diagnosis_date FROM delivered WHERE file_name = 'test/test_claims.csv')",
    "(FROM delivered WHERE file_name = 'test/test_web_visits.csv')",
)

OUTREACH_TARGETING_FROM_CSV = f"""
    WITH delivered AS MATERIALIZED ({LOAD_SCORING_CSV}) {_outreach_list_sql(_CSV_FEATURE_MATRIX)}"""

OUTREACH_LIST_REFRESH = f"""
    SELECT member_id, earlier.rank AS old_rank, latest.rank AS new_rank,
           CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped'
                ELSE 'kept' END AS status
    FROM ({_outreach_list_sql(scoring_snapshot_sql("2025-07-11"))}) AS earlier
    FULL JOIN ({OUTREACH_TARGETING}) AS latest USING (member_id)"""

TREATMENT_EFFECTS = f"""
    SELECT member_id, churn_prob_no_outreach, churn_prob_with_outreach, cate, cate_percentage_points
    FROM ({_RANKED})"""

PRIORITY_SCORES = _priority_scores_sql(SCORING_FEATURE_MATRIX)

RANKED_MEMBERS = f"""
    SELECT member_id, cate, churn_prob_no_outreach, priority_score, weighted_uplift, rank
    FROM ({_RANKED})"""

NET_VALUE_CURVE = f"""
    SELECT scenario AS cost_per_member, rank, member_id, net_value, y AS cumulative_uplift
    FROM ({_cost_scenarios_sql(SCORING_FEATURE_MATRIX, "0, 0.02")})"""

OUTREACH_SIZE = f"""
    SELECT count(*) AS members, knee_found, outreach_size,
           max(weighted_uplift) FILTER (rank = outreach_size) AS cutoff_uplift,
           max(y) FILTER (rank = outreach_size) AS cumulative_uplift,
           max_by(y, rank) AS total_uplift
    FROM ({_RANKED_WITH_CUTOFF}) GROUP BY knee_found, outreach_size"""

OUTREACH_SIZE_BY_COST = f"""
    SELECT scenario AS cost_per_member, knee_found, outreach_size,
           max(y) FILTER (rank = outreach_size) AS net_value_at_size,
           count(*) FILTER (net_value > 0) AS profitable_members,
           coalesce(sum(net_value) FILTER (net_value > 0), 0) AS best_net_value
    FROM ({_cost_scenarios_sql(SCORING_FEATURE_MATRIX, "0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2")})
    GROUP BY scenario, knee_found, outreach_size"""

COMPACT_OUTREACH_LIST = f"""
    SELECT member_id, rank, cate AS treatment_effect, churn_prob_no_outreach AS churn_risk_baseline
    FROM ({_RANKED}) WHERE rank <= 500"""

BUDGET_OUTREACH_LIST = f"""
    SELECT member_id, weighted_uplift,
           weighted_uplift / nullif(sum(weighted_uplift) OVER (), 0) AS uplift_share
    FROM ({_RANKED}) WHERE rank <= (SELECT ceil(count(*) / 10) FROM scoring_members)"""

UPLIFT_VS_RISK_TARGETING = f"WITH members AS MATERIALIZED ({_RANKED_WITH_CUTOFF})" + " UNION ALL ".join(
    f"""
    SELECT '{strategy}' AS strategy, count(*) AS selected, sum(cate) AS total_cate,
           sum(weighted_uplift) AS total_weighted_uplift,
           avg(churn_prob_no_outreach) AS mean_baseline_risk,
           count(*) FILTER (rank <= outreach_size) AS shared_members
    FROM (FROM members
          QUALIFY row_number() OVER (ORDER BY {strategy} DESC, member_id) <= outreach_size)"""
    for strategy in ("weighted_uplift", "cate", "churn_prob_no_outreach")
)

_REWEIGHTED = f"""
    SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY net_value DESC, member_id) AS rank
    FROM (SELECT scenario, member_id, cate,
                 cate * (w[1] * has_priority_condition + w[2] * health_content_pct
                         + w[3] * tenure_norm) * churn_prob_no_outreach AS net_value
          FROM (SELECT *,
                       unnest(['default', 'no_condition', 'no_content', 'no_tenure']) AS scenario,
                       unnest([[2, 1.5, 1], [0, 1.5, 1], [2, 0, 1], [2, 1.5, 0]]::DOUBLE[][]) AS w
                FROM ({_RANKED})))"""

PRIORITY_WEIGHT_SENSITIVITY = f"""
    WITH listed AS (FROM ({_with_knee_sql(_REWEIGHTED)}) WHERE rank <= outreach_size)
    SELECT scenario, knee_found, outreach_size,
           count(*) FILTER (member_id IN (SELECT member_id FROM listed WHERE scenario = 'default'))
               AS shared_members,
           sum(cate) AS total_cate
    FROM listed GROUP BY scenario, knee_found, outreach_size"""

OUTREACH_LIST_PROFILE = f"""
    SELECT {TENURE_BAND} AS tenure_band, has_priority_condition, count(*) AS members,
           count(*) FILTER (rank <= outreach_size) AS selected,
           selected / members AS selected_share, avg(cate) AS mean_cate,
           avg(churn_prob_no_outreach) AS mean_baseline_risk
    FROM ({_RANKED_WITH_CUTOFF}) JOIN scoring_members USING (member_id)
    GROUP BY tenure_band, has_priority_condition"""
