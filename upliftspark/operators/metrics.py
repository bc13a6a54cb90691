"""Exact classification metrics. Inputs have the label ``churn`` and the score ``churn_prob``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from upliftspark.functions.numeric import ratio_or_zero
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    project,
    struct,
    with_columns,
)
from upliftspark.operators.ordering import with_running_sums
from upliftspark.runtime import materialize

CLASS_COUNTS = {
    "churners": "count_if(churn = 1)",
    "non_churners": "count_if(churn = 0)",
}
CONFUSION_COUNTS = {
    "true_positives": "count_if(churn = 1 AND predicted_churn = 1)",
    "false_positives": "count_if(churn = 0 AND predicted_churn = 1)",
    "false_negatives": "count_if(churn = 1 AND predicted_churn = 0)",
    "true_negatives": "count_if(churn = 0 AND predicted_churn = 0)",
}
ARMS = {"all": "TRUE", "contacted": "outreach = 1", "control": "outreach = 0"}


def class_balance(roster: DataFrame) -> DataFrame:
    """Compute the churn rate and the positive class weight that balances the two classes."""
    return with_columns(
        aggregate(roster, members="count(*)", **CLASS_COUNTS),
        churn_rate="try_divide(churners, members)",
        positive_weight="try_divide(non_churners, churners)",
    )


def threshold_sweep(
    scored: DataFrame, group_columns: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Return one row per distinct score, with class counts at that score and at or above it.

    Members are aggregated by score before sorting, so ties reduce the rows to sort. Any additional
    ``agg_exprs`` are computed in the same aggregation.
    """
    counts = aggregate(
        scored, *group_columns, "churn_prob AS threshold", **CLASS_COUNTS, **agg_exprs
    )
    return with_running_sums(
        materialize(counts), ["threshold DESC"], list(CLASS_COUNTS), group_columns
    )


def area_under_roc(
    churners: str = "churners", non_churners: str = "non_churners"
) -> str:
    """Return aggregate SQL for a sweep's AUC: the share of pairs where the churner scores higher.

    Ties count as 0.5. The result is null if either class is absent.
    """
    concordant_pairs = f"sum({non_churners} * (running_{churners} - {churners} / 2))"
    total_pairs = f"CAST(sum({churners}) AS DOUBLE) * sum({non_churners})"
    return f"try_divide({concordant_pairs}, {total_pairs})"


def roc_auc(sweep: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute the class counts and exact AUC for each group of a ``threshold_sweep``."""
    return aggregate(
        sweep,
        *group_columns,
        churners="sum(churners)",
        non_churners="sum(non_churners)",
        auc=area_under_roc(),
    )


def auc_by_group(scored: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``roc_auc`` from scored members, for callers that do not reuse the sweep."""
    return roc_auc(threshold_sweep(scored, group_columns), group_columns)


def roc_auc_by_arm(scored: DataFrame) -> DataFrame:
    """Compute AUC overall and per outreach arm from one sweep. Empty arms still get a row."""
    count_exprs = {
        f"{arm}_{class_name}": f"{count_sql} FILTER (WHERE {predicate})"
        for arm, predicate in ARMS.items()
        for class_name, count_sql in CLASS_COUNTS.items()
    }
    counts = aggregate(scored, "churn_prob", **count_exprs)
    sweep = with_running_sums(
        materialize(counts), ["churn_prob DESC"], list(count_exprs)
    )
    arm_metrics = array(
        struct(
            arm=literal(arm),
            **{
                class_name: f"coalesce(sum({arm}_{class_name}), 0)"
                for class_name in CLASS_COUNTS
            },
            auc=area_under_roc(f"{arm}_churners", f"{arm}_non_churners"),
        )
        for arm in ARMS
    )
    return aggregate(sweep, arms=arm_metrics).selectExpr("inline(arms)")


def roc_curve(sweep: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Return all points of the ROC curve, prepending the origin."""
    return _build_curve(
        sweep,
        group_columns,
        start={"fpr": "0D", "tpr": "0D"},
        points={
            "fpr": "try_divide(running_non_churners, total_non_churners)",
            "tpr": "try_divide(running_churners, total_churners)",
        },
    )


def precision_recall_curve(
    sweep: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return all points of the precision-recall curve, prepending recall 0, precision 1."""
    return _build_curve(
        sweep,
        group_columns,
        start={"recall": "0D", "precision": "1D"},
        points={
            "recall": "try_divide(running_churners, total_churners)",
            "precision": "running_churners / (running_churners + running_non_churners)",
        },
    )


def _build_curve(
    sweep: DataFrame,
    group_columns: Sequence[str],
    start: dict[str, str],
    points: dict[str, str],
) -> DataFrame:
    group_rows = (
        sweep.filter("rank = 1")
        if group_columns
        else sweep.sparkSession.range(0, 1, 1, 1)
    )
    start_points = project(
        group_rows, *group_columns, point_no="0L", threshold="DOUBLE(NULL)", **start
    )
    return start_points.union(
        project(sweep, *group_columns, point_no="rank", threshold="threshold", **points)
    )


def split_performance(scored: DataFrame, sweep: DataFrame) -> DataFrame:
    """Compute AUC and confusion counts per ``split``, plus the train-validation AUC gap."""
    aucs = roc_auc(sweep, ["split"])
    gap = "max(auc) FILTER (WHERE split = 'train') - max(auc) FILTER (WHERE split = 'validation')"
    counts = aggregate(scored, "split", members="count(*)", **CONFUSION_COUNTS)
    return (
        counts.join(aucs, "split")
        .withColumn("overfitting_gap", aggregate(aucs, gap=gap).scalar())
        .selectExpr(
            "split", "members", "churners", "auc", "overfitting_gap", *CONFUSION_COUNTS
        )
    )


def class_report(scored: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, averages, and accuracy (under ``f1``)."""

    def class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
        return {
            "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
            "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
            "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
            "support": f"({tp} + {fn})",
        }

    non_churn = class_metrics_sql(
        "true_negatives", "false_negatives", "false_positives"
    )
    churn = class_metrics_sql("true_positives", "false_positives", "false_negatives")

    def average_metrics_sql(non_churn_weight: str, churn_weight: str) -> dict[str, str]:
        means = {
            metric: ratio_or_zero(
                f"{non_churn[metric]} * {non_churn_weight} + {churn[metric]} * {churn_weight}",
                f"{non_churn_weight} + {churn_weight}",
            )
            for metric in ("precision", "recall", "f1")
        }
        return means | {"support": "members"}

    accuracy = ratio_or_zero("true_positives + true_negatives", "members")
    report_rows = {
        "non_churn": non_churn,
        "churn": churn,
        "accuracy": {
            "precision": "NULL",
            "recall": "NULL",
            "f1": accuracy,
            "support": "members",
        },
        "macro_avg": average_metrics_sql("1", "1"),
        "weighted_avg": average_metrics_sql(non_churn["support"], churn["support"]),
    }
    report = array(
        struct(line=literal(name), **metrics) for name, metrics in report_rows.items()
    )
    return aggregate(scored, members="count(*)", **CONFUSION_COUNTS).selectExpr(
        f"inline({report})"
    )


def calibration_table(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn per outreach arm and equal-width probability bin."""
    return aggregate(
        scored,
        "outreach",
        f"least(CAST(churn_prob * {bins} AS INT), {bins - 1}) AS band",
        members="count(*)",
        churners=CLASS_COUNTS["churners"],
        mean_churn_prob="avg(churn_prob)",
        churn_rate="avg(churn)",
    )
