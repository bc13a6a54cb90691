"""DuckDB SQL for the evaluation queries. Scoring checks each leaf's conditions independently."""

from upliftspark.queries.features_sql import TRAINING_FEATURE_MATRIX, feature_matrix


def unpivot_features_sql(matrix_sql: str, key_columns: str) -> str:
    return f"""
        UNPIVOT (SELECT {key_columns}, COLUMNS(* EXCLUDE ({key_columns}))::DOUBLE FROM ({matrix_sql}))
        ON COLUMNS(* EXCLUDE ({key_columns})) INTO NAME feature VALUE value"""


def matched_leaves_sql(matrix_sql: str) -> str:
    return f"""
        SELECT member_id, tree_no, leaf_id, leaf_value
        FROM ({unpivot_features_sql(matrix_sql, "member_id")})
        JOIN (SELECT tree_no, leaf_id, leaf_value, unnest(tests, recursive := true)
              FROM model_leaves) USING (feature)
        GROUP BY ALL HAVING bool_and((value < threshold) = below)"""


def churn_probability_sql(matrix_sql: str, alias: str = "churn_prob") -> str:
    return f"""
        SELECT member_id, 1 / (1 + exp(-sum(leaf_value))) AS {alias}
        FROM ({matched_leaves_sql(matrix_sql)}) GROUP BY member_id"""


def mid_rank_sql(source_sql: str, score_column: str, partition_by: str) -> str:
    """Build SQL that adds ``mid_rank``, the ascending rank of ``score_column`` with ties averaged."""
    return f"""
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY {score_column})
                  + (count(*) OVER (PARTITION BY {partition_by}, {score_column}) - 1) / 2 AS mid_rank
        FROM ({source_sql})"""


# The Mann-Whitney form of the AUC, as an aggregate over the output of ``mid_rank_sql``.
RANK_SUM_AUC = """(sum(mid_rank * churn) - sum(churn) * (sum(churn) + 1) / 2)
                  / nullif(sum(churn) * sum(1 - churn), 0)"""


def _scores_sql(matrix_sql: str) -> str:
    return f"""
        SELECT member_id, churn, outreach, churn_prob, (churn_prob > 0.5)::INT AS predicted_churn
        FROM churn_labels JOIN ({churn_probability_sql(matrix_sql)}) USING (member_id)"""


def _scores_without_log_sql(missing: str) -> str:
    logs = (
        f"(FROM {log} WHERE {log != missing})"
        for log in ("app_usage", "claims", "web_visits")
    )
    matrix_sql = f"""
        SELECT features.*, outreach FROM ({feature_matrix("churn_labels", *logs)}) AS features
        JOIN churn_labels USING (member_id)"""
    return f"SELECT '{missing}' AS missing_log, * FROM ({_scores_sql(matrix_sql)})"


CHURN_SCORES = _scores_sql(TRAINING_FEATURE_MATRIX)

_SCORES_BY_ARM = f"""
    SELECT *, unnest(['all', if(outreach = 1, 'contacted', 'control')]) AS arm
    FROM ({CHURN_SCORES})"""

ROC_AUC = f"""
    SELECT arm, count(*) FILTER (churn = 1) AS churners,
           count(*) FILTER (churn = 0) AS non_churners, {RANK_SUM_AUC} AS auc
    FROM (VALUES ('all'), ('contacted'), ('control')) AS arms(arm)
    LEFT JOIN ({mid_rank_sql(_SCORES_BY_ARM, "churn_prob", "arm")}) USING (arm)
    GROUP BY arm"""

_CURVE_POINTS = f"""
    SELECT DISTINCT dense_rank() OVER flagged AS point_no, churn_prob AS threshold,
           sum(1 - churn) OVER flagged / nullif(sum(1 - churn) OVER (), 0) AS fpr,
           sum(churn) OVER flagged / nullif(sum(churn) OVER (), 0) AS tpr,
           avg(churn) OVER flagged AS "precision"
    FROM ({CHURN_SCORES}) WINDOW flagged AS (ORDER BY churn_prob DESC)"""

ROC_CURVE = f"""
    SELECT point_no, threshold, fpr, tpr FROM ({_CURVE_POINTS}) UNION ALL SELECT 0, NULL, 0, 0"""

PR_CURVE = f"""
    SELECT point_no, threshold, tpr AS recall, "precision" FROM ({_CURVE_POINTS})
    UNION ALL SELECT 0, NULL, 0, 1"""

CLASS_REPORT = f"""
    WITH scores AS ({CHURN_SCORES}),
    classes AS (
        SELECT if(class = 1, 'churn', 'non_churn') AS line,
               coalesce(avg((churn = class)::INT) FILTER (predicted_churn = class), 0) AS p,
               coalesce(avg((predicted_churn = class)::INT) FILTER (churn = class), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
               count(*) FILTER (churn = class) AS n
        FROM (SELECT *, unnest([0, 1]) AS class FROM scores) GROUP BY class)
    SELECT line, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
    UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
    UNION ALL SELECT 'weighted_avg', sum(p * n) / sum(n), sum(r * n) / sum(n),
                     sum(f * n) / sum(n), sum(n)::BIGINT FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, avg((churn = predicted_churn)::INT), count(*)
              FROM scores"""

CALIBRATION_TABLE = f"""
    SELECT outreach, least(floor(10 * churn_prob), 9)::INT AS band, count(*) AS members,
           sum(churn)::BIGINT AS churners, avg(churn_prob) AS mean_churn_prob,
           avg(churn) AS churn_rate
    FROM ({CHURN_SCORES}) GROUP BY ALL"""

LOSS_BY_TREE_COUNT = f"""
    SELECT tree_no, log_loss, row_number() OVER (ORDER BY log_loss, tree_no) = 1 AS is_best
    FROM (SELECT tree_no, -avg(ln(if(churn = 1, p, 1 - p))) AS log_loss
          FROM (SELECT *, 1 / (1 + exp(-sum(leaf_value) OVER (
                           PARTITION BY member_id ORDER BY tree_no))) AS p
                FROM ({matched_leaves_sql(TRAINING_FEATURE_MATRIX)}))
          JOIN churn_labels USING (member_id) GROUP BY tree_no)"""

_SCORES_BY_MISSING_LOG = " UNION ALL ".join(
    map(_scores_without_log_sql, ("none", "app_usage", "claims", "web_visits"))
)

MISSING_LOG_IMPACT = f"""
    WITH scores AS ({mid_rank_sql(_SCORES_BY_MISSING_LOG, "churn_prob", "missing_log")})
    SELECT missing_log, {RANK_SUM_AUC} AS auc, avg(churn_prob) AS mean_churn_prob,
           count(*) FILTER (predicted_churn != usual) AS changed_predictions
    FROM scores
    JOIN (SELECT member_id, predicted_churn AS usual FROM scores WHERE missing_log = 'none')
         USING (member_id)
    GROUP BY missing_log"""
