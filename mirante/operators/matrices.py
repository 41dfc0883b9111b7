"""Iterative solvers for matrices stored as DataFrames in coordinate (COO) format. Vectors are DataFrames too.

Every step is a join or a window plus a sum. Only scalars, such as a step size, are collected to the driver.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from mirante.functions.numbers import sum_columns
from mirante.operators.lookups import lookup
from mirante.workspace import materialize, release_materialized

AXES = ("row", "column")
TOLERANCE = 1e-10
MAX_STEPS = 10_000

# Number of iterative proportional fitting sweeps between convergence checks.
SWEEPS_PER_STEP = 4


def _materialize_next_state(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialise the next iteration's state and release the previous one."""
    materialized_df = materialize(next_df, "iteration")
    release_materialized(previous_df)
    return materialized_df


def _multiply_matrix_vector(
    matrix_df: DataFrame, vector_df: DataFrame, input_axis: str, output_axis: str
) -> DataFrame:
    """Multiply a matrix of ``entry`` values by a vector with one ``value`` per key of ``input_axis``."""
    joined_df = lookup(
        matrix_df, vector_df.select(input_axis, "value"), input_axis, "inner"
    )
    return joined_df.groupBy(output_axis).agg(expr("sum(entry * value) AS value"))


def _solve_conjugate_gradient(
    equations_df: DataFrame, apply_coupling: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve a positive definite system with a ``weight`` and a ``target`` per ``row``, adding a ``solution`` column.

    The system matrix is ``diag(weight) - C``, where ``apply_coupling`` multiplies a vector by ``C``. Uses the
    Chronopoulos-Gear variant, which needs one matrix-vector product and one pair of dot products per iteration.
    """
    zeros = dict.fromkeys(["solution", "direction", "image"], lit(0.0))
    state_df = materialized_df = materialize(
        equations_df.withColumns({"residual": col("target"), **zeros}), "iteration"
    )
    initial_norm_sq = previous_norm_sq = alpha = None
    for _ in range(MAX_STEPS):
        preconditioned_df = state_df.withColumn(
            "value", expr("residual / weight")
        ).drop("coupled")
        materialized_df = _materialize_next_state(
            materialized_df,
            lookup(
                apply_coupling(preconditioned_df).toDF("row", "coupled"),
                preconditioned_df,
                "row",
                "inner",
            ),
        )
        state_df = materialized_df.withColumn("response", expr("residual - coupled"))
        norm_sq, curvature = state_df.selectExpr(
            "nvl(sum(residual * value), 0)", "sum(response * value)"
        ).first()
        initial_norm_sq = initial_norm_sq or norm_sq
        if norm_sq <= initial_norm_sq * TOLERANCE**2:
            return state_df.select(*equations_df.columns, "solution")
        beta = norm_sq / previous_norm_sq if previous_norm_sq else 0.0
        alpha = norm_sq / (curvature - (beta and beta * norm_sq / alpha))
        previous_norm_sq = norm_sq
        direction = col("value") + beta * col("direction")
        direction_product = col("response") + beta * col("image")
        updates = {
            "solution": col("solution") + alpha * direction,
            "residual": col("residual") - alpha * direction_product,
        }
        state_df = state_df.withColumns(
            {"direction": direction, "image": direction_product, **updates}
        )
    raise ArithmeticError("The effects did not converge.")


def fit_two_way_effects(
    df: DataFrame, first_col: str, second_col: str, value: Column, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the mean-centred ``value`` with one additive effect per level of each of two categorical columns.

    Minimises the squared error with an L2 ``penalty`` on the effects, using only the count and sum for each pair
    of levels. Returns one DataFrame per column, with the level, ``count`` and ``effect``.
    """
    pair_stats_df = (
        df.dropna(subset=[first_col, second_col])
        .groupBy(first_col, second_col)
        .agg(count("*"), F.sum(value))
    )
    cells_df = materialize(
        pair_stats_df.toDF("row", "column", "count", "total"), "cells"
    )
    mean = cells_df.selectExpr("nvl(sum(total) / sum(count), 0)").first()[0]
    terms = {
        "weight": col("count") + float(penalty),
        "target": col("total") - mean * col("count"),
    }
    row_margins_df, column_margins_df = (
        cells_df.groupBy(axis).agg(*sum_columns("count", "total")).withColumns(terms)
        for axis in AXES
    )
    column_margins_df = materialize(column_margins_df, "margins")
    counts_df = cells_df.selectExpr("row", "column", "count AS entry")
    weighted_df = lookup(
        counts_df, column_margins_df.select("column", "weight"), "column"
    )
    shares_df = materialize(
        weighted_df.selectExpr("row", "column", "entry / weight AS entry"), "shares"
    )

    # The row effects determine the column effects, so eliminate the latter and solve for the row effects only.
    column_contribution_df = _multiply_matrix_vector(
        shares_df,
        column_margins_df.selectExpr("column", "target AS value"),
        "column",
        "row",
    )
    equations_df = row_margins_df.join(column_contribution_df, "row").selectExpr(
        "row", "count", "weight", "target - value AS target"
    )
    row_effects_df = _solve_conjugate_gradient(
        equations_df,
        lambda effects_df: _multiply_matrix_vector(
            shares_df,
            _multiply_matrix_vector(counts_df, effects_df, "row", "column"),
            "column",
            "row",
        ),
    )
    row_contribution_df = _multiply_matrix_vector(
        counts_df,
        row_effects_df.selectExpr("row", "solution AS value"),
        "row",
        "column",
    )
    column_effects_df = column_margins_df.join(
        row_contribution_df, "column"
    ).selectExpr("column", "count", "(target - value) / weight")
    return (
        row_effects_df.select("row", "count", "solution").toDF(
            first_col, "count", "effect"
        ),
        column_effects_df.toDF(second_col, "count", "effect"),
    )


def fit_margins(cells_df: DataFrame) -> DataFrame:
    """Add a ``fitted`` column by iterative proportional fitting.

    Each cell's ``weight`` is scaled by a ``row`` factor and a ``column`` factor so that rows sum to ``row_target``
    and columns to ``column_target``. Weights and targets must be positive, and both sets of targets must have the
    same total. Each matrix row or column is processed by a single task.
    """
    state_df = materialize(
        cells_df.withColumn("fitted", col("weight").cast("double")), "iteration"
    )
    scale_factors = [
        col(f"{axis}_target") / F.sum("fitted").over(Window.partitionBy(axis))
        for axis in AXES
    ]
    for _ in range(MAX_STEPS):
        scaled_df = state_df
        for factor in scale_factors * SWEEPS_PER_STEP:
            scaled_df = scaled_df.withColumns(
                {"fitted": col("fitted") * factor, "last_factor": factor}
            )
        state_df = _materialize_next_state(state_df, scaled_df)
        if state_df.where(F.abs(col("last_factor") - 1) > TOLERANCE).isEmpty():
            return state_df.drop("last_factor")
    raise ArithmeticError("The margins did not converge.")


def compute_leading_eigenvector(matrix_df: DataFrame) -> DataFrame:
    """Return the leading unit eigenvector as ``(row, value)``, with its sign chosen so that its sum is non-negative.

    The input ``(row, column, entry)`` must be positive semidefinite. Repeated squaring makes its columns converge to
    multiples of that vector in a few steps, even if the eigengap is small. A zero matrix gives an empty result.
    """
    power_df = materialize(matrix_df.where("entry != 0"), "iteration")
    previous_ratio = 0.0
    while True:
        trace, sum_of_squares = power_df.selectExpr(
            "sum(if(row = column, entry, 0))", "sum(entry * entry)"
        ).first()
        if not trace or sum_of_squares / trace**2 - previous_ratio < TOLERANCE:
            break
        previous_ratio = sum_of_squares / trace**2
        scaled_df = power_df.withColumn("entry", col("entry") / trace)
        entry_pairs_df = scaled_df.toDF("row", "middle", "first").join(
            scaled_df.toDF("middle", "column", "second"), "middle"
        )
        power_df = _materialize_next_state(
            power_df,
            entry_pairs_df.groupBy("row", "column").agg(
                expr("sum(first * second) AS entry")
            ),
        )

    dominant_column = (
        power_df.where("row = column")
        .agg(max_by("column", struct("entry", "column")))
        .first()[0]
    )
    vector_df = power_df.where(col("column") == dominant_column)
    signed_norm = vector_df.selectExpr(
        "if(sum(entry) < 0, -1, 1) * sqrt(sum(entry * entry))"
    ).first()[0]
    return vector_df.select("row", (col("entry") / (signed_norm or 1)).alias("value"))
