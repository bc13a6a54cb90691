"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from upliftspark.functions.sql import aggregate, project, with_columns
from upliftspark.sources.tables import stored

ROWS_PER_SALT = 200
MAX_SALTS = 50_000
MAX_HOT_KEYS = 1_000

# Blocked Bloom filter: the maximum number of 64-bit words, and the bits each key sets in one word.
FILTER_WORDS = 1 << 21
FILTER_BITS = 3


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name."""
    temp_name = f"result_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_column)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def unpack_rows(packed_df: DataFrame, /, **result_exprs: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_exprs``, replacing fields of the same name.

    Operators pack their input into ``row`` to avoid name collisions with intermediate columns.
    """
    field_names = packed_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    columns |= {
        name.lower(): expr(sql).alias(name) for name, sql in result_exprs.items()
    }
    return packed_df.select(*columns.values())


def row_hash(df: DataFrame) -> str:
    """Build SQL to hash all hashable columns. Unlike a random salt, it is stable across retries."""
    hashable = [
        f"`{name}`" for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    return f"hash({', '.join(hashable)})"


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and those with no match or null.

    ``df`` is not shuffled, so this can prune most of a wide table before a join. Only a Bloom
    filter of at most ``FILTER_WORDS`` rows is broadcast. Its false positive rate is 1 in 70 at ten
    million keys and grows beyond that. The key must have the same type on both sides.
    """
    key_hash = f"xxhash64({key})"
    word_index = f"pmod(shiftright({key_hash}, {6 * FILTER_BITS}), {FILTER_WORDS})"
    bit_positions = (
        f"INT(shiftright({key_hash}, {6 * bit}) & 63)" for bit in range(FILTER_BITS)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_df = broadcast(
        aggregate(keys_df, f"{word_index} AS _word", _bits=f"bit_or({mask})")
    )
    may_match = expr(
        f"{word_index} = _word AND (_bits | {mask}) = _bits AND {key} IS NOT NULL"
    )
    return df.join(bloom_df, may_match, "semi"), df.join(bloom_df, may_match, "anti")


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``groups_df``, which has one row per ``key`` with a ``group_size`` row count.

    Hot keys are salted to spread skewed groups across tasks. Only the hot key list, capped at
    ``MAX_HOT_KEYS`` rows, is explicitly broadcast. Other keys are joined unsalted; any excluded by
    the cap accounts for less than 1 / ``MAX_HOT_KEYS`` of the rows. Without a join ``hint``, Spark
    chooses the strategy from the materialized size of ``groups_df``.
    """
    groups_df = stored(groups_df, "groups")
    sizes_df = groups_df.select("group_size").filter(f"group_size > {ROWS_PER_SALT}")
    top_sizes = sizes_df.orderBy(desc("group_size")).take(MAX_HOT_KEYS + 1)
    cutoff = (
        top_sizes[-1].group_size if len(top_sizes) > MAX_HOT_KEYS else ROWS_PER_SALT
    )
    hinted_df = groups_df.hint(hint) if hint else groups_df
    if not top_sizes:
        return df.join(hinted_df, key, how)

    is_hot = f"group_size > {cutoff}"
    num_salts = (
        f"IF({is_hot}, least(ceil(group_size / {ROWS_PER_SALT}), {MAX_SALTS}), 1)"
    )
    hot_keys_df = broadcast(project(groups_df.filter(is_hot), key, _salts=num_salts))
    salt = f"IF(_salts IS NULL, 0, pmod({row_hash(df)}, _salts))"
    salted_df = with_columns(df.join(hot_keys_df, key, "left"), _salt=salt)
    replicated_df = with_columns(
        hinted_df, _salt=f"explode(sequence(0L, {num_salts} - 1))"
    )
    return (
        salted_df.drop("_salts").join(replicated_df, [key, "_salt"], how).drop("_salt")
    )


def with_group_aggregates(df: DataFrame, key: str, **agg_exprs: str) -> DataFrame:
    """Add ``group_size`` and ``agg_exprs`` per ``key``, as a skew-safe alternative to a window."""
    return salted_join(df, aggregate(df, key, group_size="count(*)", **agg_exprs), key)
