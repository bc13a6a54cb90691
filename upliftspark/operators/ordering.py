"""Global ranks and running sums that avoid a single-partition sort.

An unpartitioned window sorts all rows in one task, and a per-group window has the same bottleneck
on the largest group. Instead, rows are range-partitioned into *slices*. Each slice is ranked and
summed independently, then offset by the totals of the preceding slices. The sort key includes the
tie-breaker, so even a score shared by a third of all members is spread over many slices.

The ranked slices are checkpointed so that the offsets and the rows use the same partitioning.
Results are sorted both across and within partitions. Sort keys are column names with an optional
`` DESC`` suffix.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count_if, desc, expr, lit
from pyspark.sql.types import StructType

from upliftspark.functions.sql import aggregate, array, literal, with_columns
from upliftspark.operators.slicing import DESCENDING, Slicing
from upliftspark.runtime import collect_bounded, materialize, create_small_dataframe

SortKey = Sequence[str]

# The relative rank error is at most 1 / SKETCH_ACCURACY. Bounds allow for three times that error.
SKETCH_ACCURACY = 10_000
SKETCH_MARGIN = 3

# Top-k filtering stops once there are at most this many candidates per requested row.
CANDIDATE_LIMIT_FACTOR = 1.1


def score_desc_sort_key(score_column: str) -> SortKey:
    """Return a sort key for descending score, breaking ties by ascending member id."""
    return [score_column + DESCENDING, "member_id"]


def with_rank(
    df: DataFrame, order_by: SortKey, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 1-based ``rank`` within each group, and ``group_size``, in one shuffle.

    ``order_by`` must break all ties. Groups may be of any size, but ``group_by`` should have low
    cardinality, such as classes or scenarios. The last stage of ``df`` runs twice because Spark
    samples it first, so materialize inputs that are expensive to compute.
    """
    sort_columns = [
        desc(name.removesuffix(DESCENDING)) if name.endswith(DESCENDING) else name
        for name in (*group_by, *order_by)
    ]
    numbered_df = with_columns(
        df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        _slice="spark_partition_id()",
        rank="monotonically_increasing_id()",
    )
    return _apply_slice_offsets(materialize(numbered_df), group_by, values=())


def filter_top_k_candidates(
    df: DataFrame,
    score: str,
    k: int,
    total: int | None = None,
    id_column: str | None = None,
) -> DataFrame:
    """Filter ``df`` to a superset of the top ``k`` rows by ``score``.

    At most 10% more than ``k`` rows remain. A quantile sketch gives a guaranteed lower bound on
    the cutoff. Its error grows with the input size, so it is recomputed on the rows above the
    bound, which reduces the excess rows by a factor of 1,000. Ties at the cutoff are filtered the
    same way to the smallest ``id_column`` values. Without ``id_column``, all ties are kept.

    No rows are shuffled, but ``df`` is scanned several times and should be materialized. ``total``
    is its row count, if known. Scores and ids must not be null.
    """
    if k <= 0:
        return df.filter("FALSE")
    # The sketch uses doubles, so ids that round to the same double are kept or dropped together.
    score_exprs = [score, f"-DOUBLE({id_column})"] if id_column else [score]
    return df.filter(
        _build_top_k_predicate(
            df, score_exprs, k, df.count() if total is None else total
        )
    )


def _build_top_k_predicate(
    df: DataFrame, score_exprs: Sequence[str], k: int, total: int
) -> Column:
    """Build the predicate for ``filter_top_k_candidates``. Later ``score_exprs`` break ties."""
    predicate = lit(True)
    while score_exprs and total > k * CANDIDATE_LIMIT_FACTOR:
        quantile = max(1 - k / total - SKETCH_MARGIN / SKETCH_ACCURACY, 0.0)
        bound_expr = f"percentile_approx({score_exprs[0]}, {literal(quantile)}, {SKETCH_ACCURACY})"
        (bound,) = aggregate(df.filter(predicate), bound=bound_expr).first()
        predicate = expr(score_exprs[0]) > bound
        is_tied = expr(score_exprs[0]) == bound
        total, tie_count = df.select(count_if(predicate), count_if(is_tied)).first()
        if total < k:
            return predicate | (
                is_tied
                & _build_top_k_predicate(
                    df.filter(is_tied), score_exprs[1:], k - total, tie_count
                )
            )
    return predicate


def with_running_sums(
    df: DataFrame,
    order_by: SortKey,
    values: Sequence[str],
    group_by: Sequence[str] = (),
    total: int | None = None,
) -> DataFrame:
    """Add the ``with_rank`` columns, plus ``running_X`` and ``total_X`` for each of ``values``.

    The ``values`` columns must not contain nulls. Uses one shuffle. ``df`` is sampled beforehand,
    and counted unless its row count is passed as ``total``, so it should be materialized.
    """
    slicing = Slicing.sample(df, [*group_by, *order_by], total)
    running_window = f"""OVER (
        PARTITION BY {", ".join(["_slice", *group_by])} ORDER BY {", ".join(order_by)}
        ROWS UNBOUNDED PRECEDING)"""
    slice_sums = with_columns(
        slicing.deal(with_columns(df, _slice=slicing.slice_of()), "_slice"),
        rank=f"row_number() {running_window}",
        **{f"running_{column}": f"sum({column}) {running_window}" for column in values},
    )
    return _apply_slice_offsets(materialize(slice_sums), group_by, values)


def exact_median(value: str, seen: str, total: str) -> str:
    """Build an aggregate expression for the exact median from cumulative counts.

    ``seen`` is the running item count in ascending ``value`` order, and ``total`` is the overall
    count. This avoids Spark's ``median``, which collects a group's distinct values in one task.
    """
    lower = f"min({value}) FILTER (WHERE 2 * {seen} >= {total})"
    upper = f"min({value}) FILTER (WHERE 2 * {seen} > {total})"
    return f"({lower} + {upper}) / 2"


def median_bounds(value: str) -> str:
    """Build an aggregate expression for guaranteed lower and upper bounds on the median."""
    quantiles = array(
        literal(0.5 + sign * SKETCH_MARGIN / SKETCH_ACCURACY) for sign in (-1, 1)
    )
    return f"percentile_approx({value}, {quantiles}, {SKETCH_ACCURACY})"


def median_between(
    df: DataFrame, value: str, low: float, high: float, total: int
) -> float:
    """Compute the exact median of ``total`` rows, given the bounds from ``median_bounds``.

    Clamping values to the bounds preserves the median. Map-side aggregation then combines the
    clamped rows, so only the few distinct values within the bounds are shuffled.
    """
    clamped = f"least(greatest({value}, {literal(low)}), {literal(high)}) AS value"
    value_counts = materialize(aggregate(df, clamped, items="count(*)"))
    estimated_rows = total * 2 * SKETCH_MARGIN // SKETCH_ACCURACY
    cumulative_counts = with_running_sums(
        value_counts, ["value"], ["items"], total=estimated_rows
    )
    median_expr = exact_median("value", seen="running_items", total="total_items")
    return aggregate(cumulative_counts, median=median_expr).first()[0]


def _apply_slice_offsets(
    sliced_df: DataFrame, group_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Convert per-slice ranks and running sums to per-group ones by adding slice offsets."""
    offsets = _compute_slice_offsets(sliced_df, group_by, values)
    join_condition = " AND ".join(
        f"{key} <=> _offset.{key}" for key in ("_slice", *group_by)
    )
    return with_columns(
        sliced_df.join(
            broadcast(offsets.selectExpr("struct(*) AS _offset")), expr(join_condition)
        ),
        rank="rank - _offset.first_rank + 1 + _offset.earlier_rows",
        group_size="_offset.total_rows",
        **{
            f"running_{column}": f"_offset.earlier_{column} + running_{column}"
            for column in values
        },
        **{f"total_{column}": f"_offset.total_{column}" for column in values},
    ).drop("_slice", "_offset")


def _compute_slice_offsets(
    sliced_df: DataFrame, group_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For each slice and group, compute totals over the preceding slices and over all slices.

    Slices are range-partitioned by group first, so the result has fewer rows than the number of
    slices plus the number of groups.
    """
    measures = {"rows": "count(*)", **{column: f"sum({column})" for column in values}}
    summary = aggregate(
        sliced_df, "_slice", *group_by, first_rank="min(rank)", **measures
    )
    base_columns = ["_slice", *group_by, "first_rank"]

    totals_by_group: dict[tuple, Counter] = defaultdict(Counter)
    offsets = []
    for slice_row in sorted(
        collect_bounded(summary, "The slice summary"), key=lambda row: row[0]
    ):
        totals = totals_by_group[tuple(slice_row[column] for column in group_by)]
        offsets.append(
            (
                [slice_row[name] for name in base_columns]
                + [totals[name] for name in measures],
                totals,
            )
        )
        totals.update({name: slice_row[name] for name in measures})

    schema = StructType([summary.schema[name] for name in base_columns])
    for prefix in ("earlier", "total"):
        for name in measures:
            schema.add(f"{prefix}_{name}", summary.schema[name].dataType)
    records = (
        offset + [totals[name] for name in measures] for offset, totals in offsets
    )
    return create_small_dataframe(sliced_df.sparkSession, records, schema)
