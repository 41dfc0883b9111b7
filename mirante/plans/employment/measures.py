"""Filters and aggregate measures shared by the employment analyses. All operate on a signed ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from mirante.functions.months import is_valid_month, to_month_index, extract_year
from mirante.functions.numbers import parse_money, sum_or_zero
from mirante.operators.lookups import lookup
from mirante.operators.tasks import with_column_no_pushdown
from mirante.plans.employment.codebooks import CANCELLED, HIRING_TYPES, SEPARATION_TYPES

# Default training cutoff (inclusive) for forecasts and models.
LAST_TRAINING_MONTH = 202312


def is_hiring() -> Column:
    return expr(f"tipomovimentacao IN {HIRING_TYPES}")


def is_separation() -> Column:
    return expr(f"tipomovimentacao IN {SEPARATION_TYPES}")


def is_cancellation() -> Column:
    return expr(f"tipo = '{CANCELLED}'")


def net_balance(condition: Column | None = None) -> Column:
    """Sum the net job balance of a group, optionally only over rows matching ``condition``."""
    sign = col("saldomovimentacao")
    return sum_or_zero(sign if condition is None else when(condition, sign))


def net_count(condition: Column | None = None) -> Column:
    """Count movements net of cancellations, each of which counts as -1."""
    weight = when(is_cancellation(), -1).otherwise(1)
    return sum_or_zero(weight if condition is None else when(condition, weight))


def reported(ledger: DataFrame) -> DataFrame:
    """Return the on-time and late rows, excluding cancellations."""
    return ledger.where(~is_cancellation())


def filter_reported_hirings(ledger: DataFrame) -> DataFrame:
    return reported(ledger.where(is_hiring()))


def filter_positive_wages(ledger: DataFrame) -> DataFrame:
    """Replace the ``salario`` string with its parsed value and keep rows where it is positive."""
    return with_column_no_pushdown(ledger, "salario", parse_money("salario")).where(
        "salario > 0"
    )


def filter_paid_hirings(ledger: DataFrame) -> DataFrame:
    return filter_positive_wages(filter_reported_hirings(ledger))


def filter_valid_months(ledger: DataFrame) -> DataFrame:
    """Keep rows with a valid month, adding its year as ``ano`` and its month index as ``month``."""
    month = col("competenciamov")
    return ledger.where(is_valid_month(month)).withColumns(
        {"ano": extract_year(month), "month": to_month_index(month)}
    )


def with_release_lag(ledger: DataFrame) -> DataFrame:
    """Keep rows with valid movement and release months, adding their difference as ``lag_months``."""
    release_month = col("competenciadec")
    valid_rows = filter_valid_months(ledger).where(is_valid_month(release_month))
    return valid_rows.withColumn(
        "lag_months", to_month_index(release_month) - col("month")
    )


def with_region(ledger: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``regiao_turistica``, which is null for municipalities that are unmatched or have no tourism region."""
    return lookup(
        ledger,
        municipalities.selectExpr("cdibge6d AS municipio", "regiao_turistica"),
        "municipio",
    )
