"""Reshaping operators for spreadsheet rows, each of which has a ``row_no`` and an array of ``cells``."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from mirante.operators.lookups import join_group_records, lookup
from mirante.operators.ordered import get_block_id, forward_fill, keep_first


def cell(position: int) -> Column:
    """Return the cell at a 1-based position, or null if the row is too short."""
    return get("cells", position - 1)


def null_safe_not_in(value: Column, *excluded_values: str) -> Column:
    """Check that a value is not in ``excluded_values``. Unlike ``NOT IN``, this is true for null."""
    return isnull(value) | ~value.isin(*excluded_values)


def with_headings(df: DataFrame, keys: Sequence[str], first_row: int = 2) -> DataFrame:
    """Return each sheet's rows from ``first_row`` onwards, with its header row (row 1) as ``headings``."""
    headings_df = df.where("row_no = 1").select(*keys, col("cells").alias("headings"))
    return join_group_records(
        df.where(col("row_no") >= first_row), headings_df, keys, get_block_id("row_no")
    )


def find_heading_positions(
    headings: Column | str, expected_headings: Sequence[str]
) -> Column:
    """Return the 0-based index of each expected heading's first occurrence in ``headings``, or -1 if it is missing."""
    return transform(
        lit(list(expected_headings)),
        lambda heading: (array_position(headings, heading) - 1).cast("int"),
    )


def extract_cells_by_position(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace ``cells`` and the ``positions`` from ``find_heading_positions`` with one column per name."""
    cell_exprs = {
        name: expr(f"get(cells, positions[{index}])")
        for index, name in enumerate(column_names)
    }
    return df.withColumns(cell_exprs).drop("cells", "positions")


def promote_header(
    df: DataFrame, keys: Sequence[str], headings: Mapping[str, str]
) -> DataFrame:
    """Convert cells to named columns using each sheet's header row (row 1). A missing heading gives null.

    ``headings`` maps column names to heading text. A single query plan handles any number of sheet layouts.
    """
    positions_df = df.where("row_no = 1").select(
        *keys, find_heading_positions("cells", headings.values()).alias("positions")
    )
    return extract_cells_by_position(
        join_group_records(
            df.where("row_no > 1"), positions_df, keys, get_block_id("row_no")
        ),
        headings,
    )


def unpivot_periods(df: DataFrame, into: str, total_label: str) -> DataFrame:
    """Unpivot the output of ``with_headings`` to one row per input row and period, with ``col_no`` and ``cell``.

    Period columns are all columns after the first whose heading is neither blank nor ``total_label``.
    Blank cells are kept.
    """
    exploded_df = df.select("*", posexplode("headings").alias("col_no", into))
    periods_df = exploded_df.where((col("col_no") > 0) & (col(into) != total_label))
    return periods_df.withColumns(
        {"cell": get("cells", "col_no"), "col_no": col("col_no") + 1}
    )


def collect_pivot_labels(
    df: DataFrame, label_col: str, order_by: Sequence[str]
) -> list[str]:
    """Collect the distinct labels to pivot into columns, in order of first appearance."""
    first_seen_df = df.groupBy(label_col).agg(F.min(struct(*order_by)).alias("first"))
    return [
        row[label_col]
        for row in sorted(first_seen_df.collect(), key=lambda row: row["first"])
    ]


def pivot_to_array(
    cells_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    order_by: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """Pivot to one row per ``keys`` with a ``values`` array of one element per label, and also return the labels.

    Labels are ordered by first appearance, and the greatest value is kept if a label has several. A row's cells are
    sorted by label index and gaps are padded with nulls. An array is used because Spark map lookups are linear in
    the number of labels, while array indexing takes constant time.
    """
    labels = collect_pivot_labels(cells_df, label_col, order_by)
    label_indices = pa.table(
        {
            label_col: pa.array(labels, pa.string()),
            "_place": pa.array(range(len(labels)), pa.int32()),
        }
    )
    indexed_df = lookup(
        cells_df,
        cells_df.sparkSession.createDataFrame(label_indices),
        label_col,
        "inner",
    )
    grouped_df = indexed_df.groupBy(*keys).agg(
        expr(f"sort_array(collect_list((_place, `{value_col}` AS value))) AS _cells")
    )
    gap_sql = f"nvl(get(_cells, at + 1)._place, {len(labels)}) - cell._place - 1"
    pad_sql = f"(cell, at) -> if({gap_sql} < 0, array(), concat(array(cell.value), array_repeat(NULL, {gap_sql})))"
    values_sql = f"concat(array_repeat(NULL, _cells[0]._place), flatten(transform(_cells, {pad_sql})))"
    return (
        grouped_df.select(*keys, explode(array(expr(values_sql))).alias("values")),
        labels,
    )


def expand_pivot_columns(
    pivoted_df: DataFrame, labels: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Expand the ``values`` array from ``pivot_to_array`` into one column per label.

    Labels come from the data and may be arbitrary text, so the new columns are named "1", "2" and so on.
    Also returns a mapping from those column names to the labels.
    """
    labels_by_column = {
        str(number): label for number, label in enumerate(labels, start=1)
    }
    select_exprs = (
        f"values[{index}] AS `{name}`" for index, name in enumerate(labels_by_column)
    )
    return (
        pivoted_df.selectExpr(*pivoted_df.drop("values").columns, *select_exprs),
        labels_by_column,
    )


def flatten_banded_report(
    df: DataFrame,
    keys: Sequence[str],
    band_header: Column,
    is_detail: Column,
    into: str,
) -> DataFrame:
    """Keep a report's detail rows and forward-fill the nearest preceding ``band_header`` value into each.

    ``band_header`` is null except on rows that start a band. Detail rows before the first band get null.
    """
    filtered_df = df.withColumns({into: band_header, "_detail": is_detail}).where(
        isnotnull(into) | col("_detail")
    )
    return (
        forward_fill(filtered_df, keys, "row_no", [into])
        .where("_detail")
        .drop("_detail")
    )


def flatten_outline(
    outline_df: DataFrame,
    levels: Sequence[str],
    label_col: str,
    get_name_col: Callable[[str], str],
) -> DataFrame:
    """Flatten a hierarchical outline to one row per leaf code, with the code and name of every level.

    Each leaf code is defined by its first occurrence. Its ancestors are the most recent codes at or above
    that row, each named by the ``label_col`` of its own row. A leaf without a label inherits the previous one.
    """
    *ancestor_levels, leaf_level = levels
    labelled_df = outline_df.withColumns(
        {
            level: when(isnotnull(level), struct(col(level).alias("code"), label_col))
            for level in ancestor_levels
        }
    )
    filled_df = forward_fill(labelled_df, [], "row_no", [*ancestor_levels, label_col])
    leaves_df = keep_first(
        filled_df.where(isnotnull(leaf_level)), [leaf_level], ["row_no"]
    )
    ancestor_cols = []
    for level in ancestor_levels:
        ancestor_cols += [
            col(f"{level}.code").alias(level),
            col(f"{level}.{label_col}").alias(get_name_col(level)),
        ]
    return leaves_df.select(
        *ancestor_cols, leaf_level, col(label_col).alias(get_name_col(leaf_level))
    )
