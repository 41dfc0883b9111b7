"""Lookup joins that enrich large tables with per-key attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    upper,
    xxhash64,
)

from mirante.functions.text import fold_accents
from mirante.operators.sizing import broadcast_if_small, is_broadcastable
from mirante.workspace import materialize

# Maximum number of tasks that a skewed group can be spread across.
NUM_SALTS = 1024


def lookup(
    fact_df: DataFrame, dimension_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a dimension on same-named columns, broadcasting it if it is small to avoid shuffling the fact table.

    Null keys never match, and duplicate dimension keys produce one row per match. Materialise a dimension
    that is aggregated from a large table: its size is then known, and if it is too large to broadcast,
    adaptive query execution can split a skewed key, which it cannot do directly above an aggregation.
    """
    return fact_df.join(broadcast_if_small(dimension_df), on, how)


def lookup_by_normalized_name(
    fact_df: DataFrame, dimension_df: DataFrame, name_col: str, dimension_name_col: str
) -> DataFrame:
    """Left join on a name. Only the dimension is normalised; fact names must already be upper case and unaccented."""
    return lookup(
        fact_df,
        dimension_df.withColumn(name_col, fold_accents(upper(dimension_name_col))),
        name_col,
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, invert: bool = False
) -> DataFrame:
    """Semi join with ``keys_df``, or anti join if ``invert``. The keys are materialised so their size is known."""
    return lookup(
        df,
        materialize(keys_df.select(key), "wanted-keys"),
        key,
        "anti" if invert else "semi",
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality. The join keys appear once in the result, with the left side's values."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def join_group_records(
    df: DataFrame, group_records_df: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Inner join rows to a table with one record per group, such as each sheet's header row.

    That table grows with the data, so it is broadcast only while it is small. Otherwise each record is
    replicated once per ``block`` of its group, so that the join of a skewed group is spread across many tasks.
    """
    if is_broadcastable(group_records_df):
        return df.join(broadcast(group_records_df), list(keys))
    blocked_df = df.withColumn("_block", block)
    replicated_df = (
        blocked_df.select(*keys, "_block").distinct().join(group_records_df, list(keys))
    )
    return blocked_df.join(replicated_df, [*keys, "_block"]).drop("_block")


def with_group_stats(
    df: DataFrame, keys: Sequence[str], member_col: Column | str
) -> DataFrame:
    """Add each group's row count as ``group_size`` and its minimum ``member_col`` as ``group_first``.

    Rows with a null key are dropped. A window or a plain join would send a skewed group to one task. Instead, rows are
    salted by member, the aggregation shuffles only partial results, and the totals are joined back on key and salt.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(member_col), lit(NUM_SALTS)))
    exploded_salts = explode(collect_set("_salt")).alias("_salt")
    stats_df = salted_df.groupBy(*keys).agg(
        count("*").alias("group_size"),
        F.min(member_col).alias("group_first"),
        exploded_salts,
    )
    return salted_df.join(stats_df, [*keys, "_salt"]).drop("_salt")
