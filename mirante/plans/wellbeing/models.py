"""PCA composite index and missing-value imputation. Both jobs use long format to support any number of variables."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    mode,
    sequence,
    stddev_pop,
    struct,
    substring,
    try_divide,
    zeroifnull,
)

from mirante.functions.numbers import clamp, parse_decimal_comma
from mirante.operators.lookups import lookup
from mirante.operators.matrices import compute_leading_eigenvector
from mirante.operators.ordered import add_row_number
from mirante.operators.tasks import register_pickle_by_value
from mirante.plans.wellbeing.indicators import read_indicators
from mirante.workspace import materialize

AREA_YEAR_KEYS = ("area_id", "ano")

# A standard deviation below this fraction of the mean is floating-point noise, so the variable is treated as constant.
MIN_SPREAD = 1e-12

# One in this many cells is held out from training to evaluate the estimates.
HOLDOUT_MODULUS = 10

# Fallback estimate for a variable with no known values.
SCALE_MIDPOINT = 0.5

# Grouping keys for the features: a cell is predicted from the mean of the other cells in each group.
NEIGHBOUR_GROUP_KEYS = (
    ("area_id", "variavel"),
    (*AREA_YEAR_KEYS, "categoria"),
    ("area_id", "categoria"),
    AREA_YEAR_KEYS,
    ("area_id",),
)

RIDGE_PENALTY = 0.01


def _aggregate_cell_values(indicators: DataFrame) -> DataFrame:
    """Return the mean ``value`` per area, year and variable, or null if there are no numeric values."""
    means = indicators.groupBy(*AREA_YEAR_KEYS, "variavel").agg(
        avg(parse_decimal_comma("valor")).alias("value")
    )
    return materialize(means, "indicator-values")


def wellbeing_composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an index per neighbourhood and year: 100 plus ten times its first principal component score.

    Variables are standardised first. Missing values are treated as the variable's mean.
    """
    values = _aggregate_cell_values(read_indicators(spark, data_dir)).dropna(
        subset="value"
    )
    moments = values.groupBy("variavel").agg(
        avg("value").alias("mean"), stddev_pop("value").alias("spread")
    )
    z_score_expr = (
        f"if(spread > {MIN_SPREAD} * abs(mean), (value - mean) / spread, 0) AS score"
    )
    z_scores = lookup(values, materialize(moments, "moments"), "variavel").selectExpr(
        *AREA_YEAR_KEYS, "variavel", z_score_expr
    )

    score_vectors = z_scores.groupBy(*AREA_YEAR_KEYS).agg(
        collect_list(struct("variavel", "score")).alias("scores")
    )
    exploded = score_vectors.selectExpr("scores", "inline(scores) AS (row, first)")
    pairs = exploded.selectExpr("row", "first", "inline(scores) AS (column, second)")
    gram_matrix = pairs.groupBy("row", "column").agg(
        expr("sum(first * second) AS entry")
    )
    weighted = lookup(
        z_scores,
        compute_leading_eigenvector(gram_matrix).toDF("variavel", "weight"),
        "variavel",
    )
    return weighted.groupBy(*AREA_YEAR_KEYS).agg(
        expr("int(count(*)) AS variables"),
        expr("100 + 10 * nvl(sum(weight * score), 0) AS composite"),
    )


def _build_cell_grid(indicators: DataFrame) -> DataFrame:
    """Build a row per area-year and variable, with its ``actual`` value and a ``known`` copy that is null if held out."""
    variables = indicators.groupBy("variavel").agg(
        mode("categoria", deterministic=True).alias("categoria")
    )
    name_prefix = substring("variavel", 1, 2)
    variables = materialize(
        add_row_number(variables, [], ["variavel"], name_prefix, into="number"),
        "variables",
    )
    values = _aggregate_cell_values(indicators)
    variable_numbers = explode(
        sequence(lit(1), lit(variables.count()).cast("bigint"))
    ).alias("number")
    grid = lookup(
        values.select(*AREA_YEAR_KEYS).distinct().select("*", variable_numbers),
        variables,
        "number",
        "inner",
    )
    holdout_condition = (
        f"(area_id % {HOLDOUT_MODULUS} + ano + number - 1) % {HOLDOUT_MODULUS} = 0"
    )
    cells = grid.join(values, [*AREA_YEAR_KEYS, "variavel"], "left")
    known_expr = f"if({holdout_condition}, NULL, value) AS known"
    return cells.selectExpr(
        *AREA_YEAR_KEYS, "variavel", "categoria", "value AS actual", known_expr
    )


def _leave_one_out_mean(group_keys: tuple[str, ...]) -> Column:
    """Return the mean deviation of the other known cells with the same ``group_keys``, or 0 if there are none."""
    window = Window.partitionBy(*group_keys)
    deviation = col("deviation")
    other_count = count(deviation).over(window) - isnotnull(deviation).cast("int")
    return zeroifnull(
        try_divide(F.sum(deviation).over(window) - zeroifnull(deviation), other_count)
    )


def _solve_ridge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve the ridge normal equations for each variable's ``weights``, given ``[X'X | X'y]`` flattened in ``products``."""
    num_predictors = len(NEIGHBOUR_GROUP_KEYS) + 1
    for batch in batches:
        equations = (
            batch["products"]
            .flatten()
            .to_numpy()
            .reshape(-1, num_predictors, num_predictors + 1)
        )
        weights = np.linalg.solve(
            equations[:, :, :-1] + RIDGE_PENALTY * np.eye(num_predictors),
            equations[:, :, -1:],
        )
        yield pa.record_batch(
            {"variavel": batch["variavel"], "weights": weights[:, :, 0].tolist()}
        )


def wellbeing_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every missing indicator, and predict a 10% holdout of the observed values for validation.

    Fits one ridge regression per variable on five leave-one-out means within the neighbourhood: the same variable in
    other years, plus its category and all variables, each for that year and for all years. Values are mean-centred.
    """
    cells = _build_cell_grid(read_indicators(spark, data_dir))
    means = materialize(
        cells.groupBy("variavel").agg(
            expr(f"nvl(avg(known), {SCALE_MIDPOINT}) AS mean")
        ),
        "means",
    )
    centred = (
        lookup(cells, means, "variavel")
        .withColumn("deviation", expr("known - mean"))
        .repartition("area_id")
    )
    predictors = {
        f"predictor_{i}": _leave_one_out_mean(group_keys)
        for i, group_keys in enumerate(NEIGHBOUR_GROUP_KEYS)
    }
    predictors["intercept"] = lit(1.0)
    features = materialize(centred.withColumns(predictors), "predictors")

    register_pickle_by_value(__name__)
    products = array(
        *(
            expr(f"sum({left} * {right})")
            for left in predictors
            for right in [*predictors, "deviation"]
        )
    )
    equations = (
        features.dropna(subset="known")
        .groupBy("variavel")
        .agg(products.alias("products"))
    )
    weights = materialize(
        equations.mapInArrow(_solve_ridge, "variavel string, weights array<double>"),
        "weights",
    )

    terms = (
        f"nvl(weights[{i}] * {predictor}, 0)" for i, predictor in enumerate(predictors)
    )
    estimate = clamp(expr(" + ".join(["mean", *terms])), 0, 1).alias("estimate")
    cells_to_impute = lookup(features.where("known IS NULL"), weights, "variavel")
    return cells_to_impute.select(*AREA_YEAR_KEYS, "variavel", "actual", estimate)
