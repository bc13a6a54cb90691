"""Pair each row with the next row by id, without an unpartitioned window.

Rows are range-partitioned by id. The first row of each partition is replicated to the previous
one, so a per-partition window finds every successor after a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from upliftspark.functions.sql import aggregate, literal, with_columns
from upliftspark.llm.frames import unpack_rows
from upliftspark.operators.slicing import Slicing

DOCUMENTS_PER_SLICE = 10_000


def with_next_row(
    docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id"
) -> DataFrame:
    """Add ``next_X`` for each of ``columns`` from the next row by id, wrapping around at the end.

    A single row is its own successor, and empty input yields empty output. Ties on id are broken
    by ``columns``. Rows with a null id get nulls and are never a successor. Existing output
    columns are overwritten. The ids are scanned twice before the shuffle.
    """
    rows = docs.select(
        col(id_column).cast("long").alias("id"),
        struct("*").alias("row"),
    )
    non_null_ids = rows.select("id").filter("id IS NOT NULL")
    row_count, min_id = aggregate(
        non_null_ids, total="count(*)", first="min(id)"
    ).first()
    slicing = Slicing.sample(non_null_ids, ["id"], row_count, DOCUMENTS_PER_SLICE)

    payload = f"struct({', '.join(f'row.`{name}`' for name in columns)})"
    previous_slice = slicing.slice_of(id="id - 1")
    rows = with_columns(
        rows,
        home=f"IF(id IS NULL, pmod(hash({payload}), {slicing.count}), {slicing.slice_of()})",
        visited=f"""CASE WHEN id = {literal(min_id)} THEN {slicing.count - 1}
                         WHEN id IS NOT NULL THEN nullif({previous_slice}, home) END""",
    )
    replicated = rows.selectExpr(
        "id",
        "row",
        "posexplode(array_compact(array(home, visited))) AS (is_visitor, slice)",
    )
    lead_expr = (
        f"lead({payload}) OVER (PARTITION BY slice ORDER BY is_visitor, id, {payload})"
    )
    paired = with_columns(
        slicing.deal(replicated, "slice"), next=f"IF(id IS NULL, NULL, {lead_expr})"
    )
    next_columns = {f"next_{name}": f"next.`{name}`" for name in columns}
    return unpack_rows(paired.filter("is_visitor = 0"), **next_columns)
