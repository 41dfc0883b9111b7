"""Movement-level models, trained on months up to a cutoff and used to score later months."""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when

from mirante.functions.codes import bin_values
from mirante.functions.months import to_month_index_scalar
from mirante.functions.numbers import clamp, parse_decimal_comma, parse_money, to_number
from mirante.operators.lookups import lookup
from mirante.operators.matrices import fit_two_way_effects
from mirante.operators.regression import (
    FeatureSpec,
    fit_linear_regression,
    fit_logistic_regression,
)
from mirante.plans.employment.codebooks import (
    AGE_BAND_NUMBERS,
    AGE_EDGES,
    CODEBOOKS,
    RESIGNATION,
)
from mirante.plans.employment.ledger import ROW_ID, read_ledger
from mirante.plans.employment.measures import (
    LAST_TRAINING_MONTH,
    filter_valid_months,
    is_hiring,
    is_separation,
    filter_paid_hirings,
    reported,
)

_WORKER_CATEGORIES = {
    **{
        name: CODEBOOKS[name]
        for name in ("graudeinstrucao", "sexo", "tamestabjan", "indtrabparcial")
    },
    "age_band": AGE_BAND_NUMBERS,
}
WAGE_FEATURES = FeatureSpec(
    _WORKER_CATEGORIES,
    quantities=("log_hours", "years_ahead"),
    bands=("hours_band", "ano"),
)
RESIGNATION_FEATURES = FeatureSpec(
    {**_WORKER_CATEGORIES, "occupation_group": range(10)}
)

FULL_TIME_HOURS = 44

# Wage drift is extrapolated at most this many years from the training cutoff.
MAX_DRIFT_YEARS = 10

# Shrinkage prior: a municipality or occupation effect based on this many hirings is shrunk by half.
PRIOR_HIRINGS = 3

# When fitting those effects, wages are clipped to within this factor of their prediction. This limits outliers
# from hourly rates and missing decimal commas, one of which could dominate a small municipality's effect.
WAGE_RANGE = 3


def _movements(
    spark: SparkSession,
    data_dir: str,
    movement_filter: Column,
    last_training_month: int,
) -> tuple[DataFrame, DataFrame]:
    """Build features for the matching reported movements and split them by month into training and test sets."""
    movements = filter_valid_months(
        reported(read_ledger(spark, data_dir).where(movement_filter))
    )
    hours = col("hours")
    months_ahead = col("month") - to_month_index_scalar(last_training_month)
    features = (
        movements.withColumns(
            {
                "age": to_number("idade"),
                "hours": parse_decimal_comma("horascontratuais"),
            }
        )
        .withColumns(
            {
                "age_band": bin_values(col("age"), AGE_EDGES, AGE_BAND_NUMBERS),
                "occupation_group": expr("cbo2002ocupacao div 100000"),
                "log_hours": when(
                    hours.between(4, FULL_TIME_HOURS), F.log(hours / FULL_TIME_HOURS)
                ),
                "years_ahead": clamp(
                    months_ahead / 12, -MAX_DRIFT_YEARS, MAX_DRIFT_YEARS
                ),
            }
        )
        .withColumn("hours_band", expr("int(nvl(log_hours, 0) * 4)"))
    )
    return features.where(months_ahead <= 0), features.where(months_ahead > 0)


def hiring_wage_model(
    spark: SparkSession, data_dir: str, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Predict the wage of each hiring after ``last_training_month``, including those with no reported wage.

    Log wage is regressed on worker, employer, hours and time features. The residuals are then decomposed
    into municipality and occupation effects.
    """
    train, test = _movements(spark, data_dir, is_hiring(), last_training_month)
    labelled_train = filter_paid_hirings(train)
    predicted_log_wage = fit_linear_regression(
        labelled_train, WAGE_FEATURES, F.log("salario")
    )
    residual = clamp(
        F.log("salario") - predicted_log_wage, -log(WAGE_RANGE), log(WAGE_RANGE)
    )
    municipality_effects, occupation_effects = fit_two_way_effects(
        labelled_train, "municipio", "cbo2002ocupacao", residual, PRIOR_HIRINGS
    )

    scored = lookup(
        test,
        municipality_effects.selectExpr("municipio", "effect AS town"),
        "municipio",
    )
    scored = lookup(
        scored,
        occupation_effects.selectExpr("cbo2002ocupacao", "effect AS occupation"),
        "cbo2002ocupacao",
    )
    return scored.withColumn("wage", parse_money("salario")).select(
        *ROW_ID,
        expr("if(wage > 0, wage, NULL) AS salario"),
        exp(predicted_log_wage + expr("nvl(town, 0) + nvl(occupation, 0)")).alias(
            "predicted"
        ),
    )


def resignation_model(
    spark: SparkSession, data_dir: str, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Return the resignation probability and actual label of each separation after ``last_training_month``."""
    train, test = _movements(spark, data_dir, is_separation(), last_training_month)
    is_resignation = col("tipomovimentacao") == RESIGNATION
    probability = fit_logistic_regression(train, RESIGNATION_FEATURES, is_resignation)
    return test.select(
        *ROW_ID, is_resignation.alias("resigned"), probability.alias("probability")
    )
