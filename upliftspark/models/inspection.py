"""Model inspection: loss curves, permutation importance and ablation of the three source logs.

Each function takes a labelled feature matrix. Variants of a member's row are generated and scored
within its partition, and only sums or per-score counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from upliftspark.config import DEFAULT_RULES, DEFAULT_TRAINING, FeatureRules
from upliftspark.features.matrix import (
    get_feature_groups,
    repartition_by_member,
    with_interactions,
)
from upliftspark.functions.numeric import flag, log_loss
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    project,
    struct,
    with_columns,
)
from upliftspark.models.base import ChurnModel
from upliftspark.models.ensemble import TreeEnsemble
from upliftspark.operators.effects import with_churn_score
from upliftspark.operators.metrics import area_under_roc, threshold_sweep
from upliftspark.runtime import materialize, create_small_dataframe

LOGS = ("app_usage", "claims", "web_visits")

# Mean losses that agree to this many decimals are tied; further digits depend on summation order.
LOSS_DECIMALS = 12


def loss_by_tree_count(matrix: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return the mean log loss after each tree, flagging the tree count with the lowest loss."""
    losses = dict(
        aggregate(
            _compute_staged_losses(matrix, model), "position", loss="avg(loss)"
        ).collect()
    )
    best_idx = min(
        sorted(losses), key=lambda i: round(losses[i], LOSS_DECIMALS), default=0
    )
    return create_small_dataframe(
        matrix.sparkSession,
        (
            (tree_no, losses.get(i), i == best_idx)
            for i, tree_no in enumerate(model.trees)
        ),
        "tree_no int, log_loss double, is_best boolean",
    )


def loss_by_split(matrix: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return the mean log loss per ``split`` after each tree, flagging the best validation loss."""
    aggs = {
        f"{split}_{name}": f"{agg} FILTER (WHERE split = '{split}')"
        for name, agg in {"members": "count(*)", "loss": "avg(loss)"}.items()
        for split in ("train", "validation")
    }
    curve_df = aggregate(
        _compute_staged_losses(matrix, model, "split"),
        "position + 1 AS tree_no",
        **aggs,
    )
    points = sorted(curve_df.collect())
    best_point = min(points, key=lambda point: point.validation_loss)
    return with_columns(
        create_small_dataframe(matrix.sparkSession, points, curve_df.schema),
        loss_gap="validation_loss - train_loss",
        is_best=f"tree_no = {best_point.tree_no}",
    )


def _compute_staged_losses(
    matrix: DataFrame, model: TreeEnsemble, *keep_cols: str
) -> DataFrame:
    """Compute each member's ``loss`` at every boosting ``position``, evaluating each tree once."""
    terms = {
        f"sum_{position}": term for position, term in enumerate(model.tree_terms())
    }
    sums_df = project(repartition_by_member(matrix), "churn", *keep_cols, **terms)
    names = list(terms)
    # Prefix sum: each pass doubles the trees a column covers, until it covers all preceding ones.
    # Spark compiles sums of columns, whereas it would interpret a lambda over an array.
    for stride in (2**step for step in range((len(names) - 1).bit_length())):
        partial_sums = {
            name: f"{prev} + {name}" for prev, name in zip(names, names[stride:])
        }
        sums_df = project(sums_df, "churn", *keep_cols, *names[:stride], **partial_sums)
    explode_sql = f"posexplode_outer({array(names)}) AS (position, log_odds)"
    stages_df = sums_df.selectExpr("churn", *keep_cols, explode_sql)
    return project(
        stages_df, "position", *keep_cols, loss=log_loss("log_odds", "churn")
    )


def permutation_importance(
    matrix: DataFrame, model: TreeEnsemble, seed: int = DEFAULT_TRAINING.seed
) -> DataFrame:
    """Return the increase in mean log loss when each feature takes a random member's value.

    Predictions depend only on the interval between split thresholds that a value falls in. Sampling
    that interval from the population distribution is therefore equivalent to sampling a member, and
    avoids a self-join. Loss is unchanged for a member who samples their own interval.
    """
    split_thresholds = model.thresholds()
    thresholds = {name: split_thresholds.get(name, []) for name in model.inputs}
    loss = log_loss("log_odds", "churn")
    scored_df = project(repartition_by_member(matrix), "*", log_odds=model.log_odds())
    members = materialize(
        project(scored_df, "member_id", "churn", *thresholds, base_loss=loss)
    )
    cdfs_sql = array(
        array(f"avg({flag(f'{name} < {literal(edge)}')})" for edge in edges)
        for name, edges in thresholds.items()
    )
    count, base_loss, cdfs = aggregate(
        members, count="count(*)", base_loss="avg(base_loss)", shares=cdfs_sql
    ).first()

    permuted_df = _permute_each_input(members, thresholds, cdfs, seed)
    rescored_df = project(
        permuted_df, "swapped", "churn", "base_loss", log_odds=model.log_odds()
    )
    mean_increase = f"sum({loss} - base_loss) / {count}"
    loss_increases = dict(
        aggregate(rescored_df, "swapped", rise=mean_increase).collect()
    )
    return create_small_dataframe(
        matrix.sparkSession,
        (
            (name, base_loss, loss_increases.get(i, 0.0))
            for i, name in enumerate(thresholds)
        ),
        "feature string, base_loss double, loss_increase double",
    )


def _permute_each_input(
    members: DataFrame,
    thresholds: Mapping[str, Sequence[float]],
    cdfs: Sequence[Sequence[float]],
    seed: int,
) -> DataFrame:
    """Return a row per member and feature (index ``swapped``) resampled into another interval."""

    def feature_lookup_sql(values_by_feature: Iterable[Sequence[float]]) -> str:
        table = array(array(map(literal, values)) for values in values_by_feature)
        return f"CAST({table} AS ARRAY<ARRAY<DOUBLE>>)[swapped]"

    thresholds_sql = feature_lookup_sql(thresholds.values())
    cdf_sql = feature_lookup_sql(cdfs)
    uniform = f"pmod(xxhash64({seed}, swapped, member_id), {2**53}) / {2**53}"
    sample = struct(
        swapped="swapped",
        own_interval=f"size(filter({thresholds_sql}, cut -> cut <= value))",
        drawn_interval=f"size(filter({cdf_sql}, share -> share <= {uniform}))",
    )
    samples = f"transform({array(f'DOUBLE({name})' for name in thresholds)}, (value, swapped) -> {sample})"
    changed_samples = (
        f"filter({samples}, draw -> draw.drawn_interval != draw.own_interval)"
    )
    exploded_df = with_columns(
        members.selectExpr("*", f"inline({changed_samples})"),
        drawn_value=f"coalesce(get({thresholds_sql}, drawn_interval - 1), DOUBLE('-inf'))",
    )
    swaps = {
        name: f"IF(swapped = {i}, drawn_value, {name})"
        for i, name in enumerate(thresholds)
    }
    return with_columns(exploded_df, **swaps)


def missing_log_impact(
    matrix: DataFrame, model: ChurnModel, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return AUC, mean score and changed predictions with all logs and with each log empty."""
    baseline_df = with_churn_score(repartition_by_member(matrix), model)
    baseline_df = project(baseline_df, *matrix.columns, usual="predicted_churn")
    scenarios = array(map(literal, ["none", *LOGS]))
    scenarios_df = with_columns(baseline_df, missing_log=f"explode({scenarios})")
    zeroed_cols = {
        feature: f"IF(missing_log = {literal(log)}, 0, {feature})"
        for log in LOGS
        for feature in get_feature_groups(rules)[log]
    }
    scored_df = with_churn_score(
        with_interactions(with_columns(scenarios_df, **zeroed_cols), rules), model
    )
    sweep_df = threshold_sweep(
        scored_df, ["missing_log"], changed="count_if(predicted_churn != usual)"
    )
    return aggregate(
        sweep_df,
        "missing_log",
        auc=area_under_roc(),
        mean_churn_prob="sum(threshold * (churners + non_churners)) / sum(churners + non_churners)",
        changed_predictions="sum(changed)",
    )
