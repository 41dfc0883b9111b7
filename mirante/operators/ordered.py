"""Order-dependent operators that scale to groups of any size.

A plain window sorts an entire group in one task. These operators split each group into blocks of
consecutive rows, aggregate each block to one row, and use those aggregates to compute the state
carried over from the preceding blocks. That state is added to each block as a seed row, so the window
over the full data is partitioned by group *and* block. The input is read twice, so materialise it
first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

# At this block size, a group of a billion rows needs no window partition larger than about 30,000 rows.
BLOCK_ROWS = 32_768

# Sort key that defines the arrival order of delivered files.
ARRIVAL_COLUMNS = ("received_at", "file_path")


def get_block_id(position_col: str) -> Column:
    """Return a row's block ID from its integer position within its group."""
    return F.expr(f"`{position_col}` div {BLOCK_ROWS}")


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _block_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(desc("_seed"), *order_by)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _evaluate_seeded_windows(
    blocked_df: DataFrame, seeds_df: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    seeded_df = blocked_df.unionByName(
        seeds_df.withColumn("_seed", lit(True)), allowMissingColumns=True
    )
    return (
        seeded_df.withColumns(window_exprs)
        .where("_seed IS NULL")
        .drop("_seed", "_block")
    )


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Fill nulls in each column with the last non-null value in the group, ordered by ``position_col``.

    A non-integer position requires a ``block`` expression that is non-decreasing in that order.
    """
    blocked_df = rows.withColumn(
        "_block", get_block_id(position_col) if block is None else block
    )
    last_values_df = blocked_df.groupBy(*keys, "_block").agg(
        *(
            max_by(name, when(isnotnull(name), col(position_col))).alias(name)
            for name in columns
        )
    )
    preceding_window = _preceding_blocks_window(keys)
    fill_window = _cumulative_window(_block_window(keys, [position_col]))
    seeds_df = last_values_df.withColumns(
        {name: last(name, ignorenulls=True).over(preceding_window) for name in columns}
    )
    return _evaluate_seeded_windows(
        blocked_df,
        seeds_df,
        {name: last(name, ignorenulls=True).over(fill_window) for name in columns},
    )


def add_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    into: str,
) -> DataFrame:
    """Add a 1-based bigint row number per group. ``block`` must be non-decreasing in ``order_by`` order."""
    blocked_df = rows.withColumns({"_block": block, into: lit(1)})
    block_sizes_df = blocked_df.groupBy(*keys, "_block").agg(F.sum(into).alias(into))
    seeds_df = block_sizes_df.withColumn(
        into, F.sum(into).over(_preceding_blocks_window(keys))
    ).where(isnotnull(into))
    return _evaluate_seeded_windows(
        blocked_df,
        seeds_df,
        {into: F.sum(into).over(_cumulative_window(_block_window(keys, order_by)))},
    )


def number_files_by_arrival(rows: DataFrame, into: str) -> DataFrame:
    """Return the distinct source files of ``rows``, numbered from 1 in arrival order."""
    return add_row_number(
        rows.select(*ARRIVAL_COLUMNS).distinct(),
        [],
        ARRIVAL_COLUMNS,
        to_date("received_at"),
        into,
    )


def add_lag_column(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    column: str,
    into: str,
) -> DataFrame:
    """Add the previous row's ``column``, like ``lag``. ``block`` must be non-decreasing in ``order_by`` order."""
    blocked_df = rows.withColumn("_block", block)
    last_values_df = blocked_df.groupBy(*keys, "_block").agg(
        max_by(column, struct(*order_by)).alias(column)
    )
    seeds_df = last_values_df.withColumn(
        column, last(column).over(_preceding_blocks_window(keys))
    ).where(isnotnull(column))
    return _evaluate_seeded_windows(
        blocked_df, seeds_df, {into: lag(column).over(_block_window(keys, order_by))}
    )


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_fn,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    deduplicated_df = rows.groupBy(*keys).agg(
        select_fn(struct(*value_cols), struct(*order_by)).alias("_kept"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated_df.select(*keys, "_kept.*", *aggregates)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to each group's first row by ``order_by``, adding any named aggregates over the whole group.

    Unlike ``dropDuplicates`` it controls which row is kept, and unlike a window it aggregates before the shuffle.
    """
    return _deduplicate(rows, keys, order_by, min_by, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like ``keep_first``, but keep each group's last row."""
    return _deduplicate(rows, keys, order_by, max_by, aggregates)
