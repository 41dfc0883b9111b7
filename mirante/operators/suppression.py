"""Secondary cell suppression for tables with subtotals, so confidential cells cannot be derived by subtraction.

A *family* is a subtotal and its child cells. If exactly one member is suppressed, the others disclose its value.
If no family has exactly one, every suppressed cell lies on a path of suppressed cells whose values can vary without
changing any published cell. The minimum set of cells is found by dynamic programming over the tree: a bottom-up pass
computes each node's cost (the minimum number of suppressed nodes in its subtree) if published and if suppressed, and
a top-down pass assigns its status. Each step processes one level of all trees, with one family per window partition.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    expr,
    least,
    row_number,
    size,
    struct,
    when,
)

from mirante.workspace import materialize

_INFINITE_COST_SQL = "double('Infinity')"


def _add_suppression_costs(
    children_df: DataFrame, tree_keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add each child's ``family`` sums and costs, and its suppression flags for a published and a suppressed parent.

    A suppressed parent requires at least one suppressed child; a published parent requires none or at least two.
    The children with the lowest marginal cost meet this constraint, and the rest take their own cheaper option.
    """
    sibling_window = Window.partitionBy(*tree_keys, "ancestors")
    cost_window = sibling_window.orderBy(expr("if_hidden - if_shown"), "code")
    ranked_df = children_df.withColumn("turn", row_number().over(cost_window))

    def compute_cost(min_suppressed: int) -> Column:
        cost = F.sum(
            expr(f"if(turn <= {min_suppressed}, if_hidden, least(if_hidden, if_shown))")
        ).over(sibling_window)
        return when(count("*").over(sibling_window) >= min_suppressed, cost).otherwise(
            expr(_INFINITE_COST_SQL)
        )

    cost_if_none = F.sum("if_shown").over(sibling_window)
    cost_if_multiple = compute_cost(2)
    parent_costs = least(cost_if_none, cost_if_multiple).alias("if_shown"), (
        compute_cost(1) + 1
    ).alias("if_hidden")
    return ranked_df.withColumns(
        {
            "family": struct(
                *(F.sum(name).over(sibling_window).alias(name) for name in sum_cols),
                *parent_costs,
            ),
            "under_hidden": expr("turn = 1 OR if_hidden < if_shown"),
            "under_shown": (cost_if_multiple < cost_if_none)
            & expr("turn <= 2 OR if_hidden < if_shown"),
        }
    )


def suppress_cells(
    leaves_df: DataFrame,
    tree_keys: Sequence[str],
    sum_cols: Sequence[str],
    is_confidential: Column,
    depth: int,
) -> DataFrame:
    """Return every node of every tree with its ``code``, ``sum_cols`` and ``hidden`` suppression flag.

    Each leaf must have non-null ``tree_keys``, a ``code``, the ``sum_cols``, and an ``ancestors`` array of 1 to
    ``depth`` codes, root first. ``is_confidential`` is a predicate on a node's sums. A root is suppressed only
    if it is itself confidential. Ties are broken by suppressing the lower code.
    """
    node_cols = [*tree_keys, "ancestors", "code", *sum_cols]
    leaf_costs_df = leaves_df.selectExpr(
        *node_cols, "0D AS if_shown", "1D AS if_hidden"
    )
    publish_cost = when(is_confidential, expr(_INFINITE_COST_SQL)).otherwise(
        col("if_shown")
    )

    level_dfs, parents_df = [], leaf_costs_df.limit(0)
    for level in range(depth, 0, -1):
        children_df = parents_df.union(
            leaf_costs_df.where(size("ancestors") == level)
        ).withColumn("if_shown", publish_cost)
        level_dfs.append(
            materialize(
                _add_suppression_costs(children_df, tree_keys, sum_cols), "families"
            )
        )
        parent_exprs = (
            f"slice(ancestors, 1, {level - 1}) AS ancestors",
            f"ancestors[{level - 1}] AS code",
        )
        parents_df = (
            level_dfs[-1]
            .where("turn = 1")
            .selectExpr(*tree_keys, *parent_exprs, "family.*")
        )

    resolved_dfs = [parents_df.select(*node_cols, is_confidential.alias("hidden"))]
    for children_df in reversed(level_dfs):
        parent_flags_df = resolved_dfs[-1].select(
            *tree_keys,
            array_append("ancestors", col("code")).alias("ancestors"),
            "hidden",
        )
        is_suppressed = expr("if(hidden, under_hidden, under_shown) AS hidden")
        resolved_dfs.append(
            materialize(
                children_df.join(parent_flags_df, [*tree_keys, "ancestors"]).select(
                    *node_cols, is_suppressed
                ),
                "cells",
            )
        )
    return reduce(DataFrame.union, resolved_dfs).drop("ancestors")
