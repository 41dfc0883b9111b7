"""Forecasts of future hirings and nowcasts of movements that have not been reported yet."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, inline, least, lit, struct

from mirante.functions.months import (
    VALID_MONTH_COUNT,
    to_month_index_scalar,
    from_month_index,
)
from mirante.operators.sizing import collect_bounded
from mirante.plans.employment.ledger import read_ledger
from mirante.plans.employment.measures import (
    LAST_TRAINING_MONTH,
    filter_valid_months,
    reported,
    filter_reported_hirings,
    with_release_lag,
)
from mirante.workspace import materialize

HORIZON_MONTHS = 6
TREND_MONTHS = 36

# Exponential decay with a two-year half-life, used to weight past hirings in a municipality's share.
MONTHLY_DECAY = 0.5 ** (1 / 24)

# Prior strength: at this many hirings in a calendar month, local and national seasonality have equal weight.
SEASONALITY_PRIOR_HIRINGS = 400

MAX_LAG_MONTHS = 12


def _forecast_total(history: np.ndarray) -> np.ndarray:
    """Forecast a gap-free monthly series using a linear trend and multiplicative monthly seasonality."""
    recent = history[-TREND_MONTHS:]
    if len(recent) < 24:
        return np.full(HORIZON_MONTHS, recent[-12:].mean())
    # Seasonality averages out over a full year, so fit the trend through the last two annual means.
    last_year_mean = recent[-12:].mean()
    prior_year_mean = recent[-24:-12].mean()
    months = np.arange(len(recent) + HORIZON_MONTHS)
    past, future = np.split(months, [len(recent)])
    trend = np.maximum(
        last_year_mean
        + (last_year_mean - prior_year_mean) / 12 * (months - past[-12:].mean()),
        0,
    )
    seasonal_factors = (np.bincount(past % 12, recent) + 1) / (
        np.bincount(past % 12, trend[past]) + 1
    )
    return trend[future] * seasonal_factors[future % 12]


def _build_national_forecast(monthly: DataFrame) -> Column:
    """Build an array with one struct per forecast ``step``, normalized by decay-weighted national hirings.

    ``level`` is the month's forecast divided by that weighted total, and ``usual`` is its calendar month's share of it.
    """
    counts_by_age = dict(
        collect_bounded(
            monthly.where("age >= 0").groupBy("age").sum("count"),
            VALID_MONTH_COUNT,
            "months",
        )
    )
    ages = np.arange(max(counts_by_age, default=0) + 1)
    totals = np.array([counts_by_age.get(age, 0) for age in ages], dtype=float)
    weighted = totals * MONTHLY_DECAY**ages
    weighted_total = weighted.sum() or 1.0
    steps = (
        struct(
            lit(step).alias("step"),
            lit(forecast / weighted_total).alias("level"),
            lit(weighted[(ages + step) % 12 == 0].sum() / weighted_total).alias(
                "usual"
            ),
        )
        for step, forecast in enumerate(_forecast_total(totals[::-1]), start=1)
    )
    return array(*steps)


def hiring_forecast(
    spark: SparkSession, data_dir: str, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Forecast hirings per municipality for the six months after ``last_training_month``, alongside actuals.

    Most municipalities have too few hirings to estimate trend or seasonality, so the forecast is top-down: the
    national total is allocated by recent share, then adjusted for local seasonality. Smaller municipalities are
    shrunk more strongly towards the national seasonal pattern.
    """
    cutoff_index = to_month_index_scalar(last_training_month)
    hirings = filter_valid_months(
        filter_reported_hirings(read_ledger(spark, data_dir))
    ).dropna(subset="municipio")
    monthly = materialize(
        hirings.groupBy(
            "municipio", (cutoff_index - col("month")).alias("age")
        ).count(),
        "town-hirings",
    )
    municipality_stats = (
        monthly.withColumn(
            "weighted", expr(f"if(age >= 0, count * pow({MONTHLY_DECAY}D, age), 0)")
        )
        .select("*", inline(_build_national_forecast(monthly)))
        .groupBy("municipio", "step", "level", "usual")
        .agg(
            expr("bool_or(age >= 0) AS has_history"),
            expr("sum(weighted) AS past"),
            expr("sum(if((age + step) % 12 = 0, weighted, 0)) AS past_in_month"),
            expr("sum(if(age = -step, count, 0)) AS actual"),
            expr("sum(if(age = 12 - step, count, 0)) AS year_before"),
        )
    )
    seasonal_adjustment = f"(past_in_month + {SEASONALITY_PRIOR_HIRINGS}) / (past * usual + {SEASONALITY_PRIOR_HIRINGS})"
    return municipality_stats.where("has_history").select(
        "municipio",
        from_month_index(cutoff_index + col("step")).alias("competenciamov"),
        "actual",
        "year_before",
        expr(f"past * level * {seasonal_adjustment} AS forecast"),
    )


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movement count per state and month after a full year of late reports.

    Uses the chain-ladder method: development factors between consecutive lags are estimated from older months,
    and each recent month's count is multiplied by the factors for its remaining lags.
    """
    movements = with_release_lag(reported(read_ledger(spark, data_dir)))
    within_max_lag = movements.where(col("lag_months").between(0, MAX_LAG_MONTHS))
    triangle = materialize(
        within_max_lag.groupBy("uf", "competenciamov", "month", "lag_months").count(),
        "reporting-delays",
    )
    latest_release = triangle.agg(expr("max(month + lag_months)")).first()[0]
    triangle_with_age = triangle.withColumn("age", lit(latest_release) - col("month"))

    def development_factor_sql(lag: int) -> str:
        after, before = (
            f"sum(count) FILTER (WHERE age > {lag} AND lag_months <= {max_lag})"
            for max_lag in (lag + 1, lag)
        )
        return f"coalesce({after} / {before}, 1)"

    factors = triangle_with_age.selectExpr(
        *map(development_factor_sql, range(MAX_LAG_MONTHS))
    ).first()
    cumulative_factors = lit(
        [float(np.prod(factors[age:])) for age in range(MAX_LAG_MONTHS + 1)]
    )
    monthly = triangle_with_age.groupBy("uf", "competenciamov", "age").agg(
        F.sum("count").alias("reported")
    )
    return monthly.withColumn(
        "expected",
        col("reported") * get(cumulative_factors, least("age", lit(MAX_LAG_MONTHS))),
    )
