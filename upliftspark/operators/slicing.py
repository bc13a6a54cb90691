"""Range partitioning with the bounds embedded in the query plan as literals.

Spark's built-in range partitioning does not expose its bounds, so a window over each partition
needs a second shuffle. Here a row's range partition (*slice*) id is an ordinary expression. One
shuffle sends slice ``i`` to partition ``i``, and a window partitioned by slice reuses it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from upliftspark.functions.sql import aggregate, array, literal, project, struct

MIN_SLICES = 16
ROWS_PER_SLICE = 100_000
SAMPLES_PER_SLICE = 200
MAX_SAMPLES = 1_000_000

DESCENDING = " DESC"


@dataclass(frozen=True)
class Slicing:
    """A range partitioning into ``count`` slices. ``order_by`` columns may end in `` DESC``."""

    order_by: Sequence[str]
    count: int
    bounds: str | None = None

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        row_count: int | None = None,
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> Slicing:
        """Compute bounds for roughly equal-sized slices from a bounded sample sorted in one task.

        ``df`` is counted first unless ``row_count`` is given, which may be an estimate.
        Rows with equal keys share a slice, so the sort key should end in a tie-breaker.
        """
        row_count = df.count() if row_count is None else row_count
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_slices = min(
            max(math.ceil(row_count / rows_per_slice), MIN_SLICES),
            row_count,
            shuffle_partitions,
        )
        if num_slices <= 1:
            return cls(order_by, 1)

        fraction = min(
            min(num_slices * SAMPLES_PER_SLICE, MAX_SAMPLES) / row_count, 1.0
        )
        keys_df = df.select(*(key.removesuffix(DESCENDING) for key in order_by))
        global_window = f"OVER (PARTITION BY 0 ORDER BY {', '.join(order_by)})"
        tiles = project(
            keys_df.sample(fraction, seed=0),
            key="struct(*)",
            position=f"row_number() {global_window}",
            tile=f"ntile({num_slices}) {global_window}",
        )
        lower_bounds = aggregate(
            tiles.filter("tile > 1"), "tile", key="min_by(key, position)"
        )
        json_expr = "to_json(array_sort(collect_list(struct(tile, key))).key)"
        num_bounds, bounds_json = aggregate(
            lower_bounds, found="count(*)", bounds=json_expr
        ).first()
        bounds_schema = f"array<{keys_df.schema.simpleString()}>"
        return cls(
            order_by,
            num_bounds + 1,
            f"from_json({literal(bounds_json)}, {literal(bounds_schema)})",
        )

    def slice_of(self, **overrides: str) -> str:
        """Build an expression that finds a row's 0-based slice id by binary search.

        ``overrides`` maps sort key columns to expressions to use in their place.
        """
        if self.count == 1:
            return "0"
        lower, upper = {}, {}
        for key in self.order_by:
            name = key.removesuffix(DESCENDING)
            operands = f"{self.bounds}[_found + _step - 1].{name}", overrides.get(
                name, name
            )
            lower[name], upper[name] = operands if key == name else reversed(operands)
        steps = array(
            str(1 << bit) for bit in reversed(range((self.count - 1).bit_length()))
        )
        should_advance = (
            f"_found + _step < {self.count} AND {struct(**lower)} <= {struct(**upper)}"
        )
        return f"aggregate({steps}, 0, (_found, _step) -> _found + IF({should_advance}, _step, 0))"

    def deal(self, df: DataFrame, slice_column: str) -> DataFrame:
        """Repartition ``df`` so that partition ``i`` holds slice ``i``."""
        return df.repartitionById(self.count, slice_column)
