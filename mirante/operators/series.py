"""Operators for monthly time series, where the ``month`` column is a month index.

Each series has at most one row per valid month, so its window partition is always small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    median,
    min_by,
    row_number,
    sequence,
    when,
)

from mirante.workspace import materialize

# Converts the median absolute deviation (MAD) of normally distributed noise to its standard deviation.
MAD_SCALE_FACTOR = 1.4826


def monthly_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("month")


def fill_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Zero-fill each series so that it covers every month between the global minimum and maximum."""
    observed_df = materialize(monthly_df.select(*keys, "month", value_col), "monthly")
    month_range = observed_df.agg(sequence(F.min("month"), F.max("month"))).scalar()
    series_df = observed_df.select(*keys).distinct().withColumn("months", month_range)
    zeros_df = series_df.select(
        *keys, explode("months").alias("month"), lit(0).alias(value_col)
    )
    return (
        observed_df.unionByName(zeros_df)
        .repartition(*keys)
        .groupBy(*keys, "month")
        .agg(F.sum(value_col).alias(value_col))
    )


def year_to_date(value_col: str, keys: Sequence[str]) -> Column:
    """Return the cumulative sum from January through the current month."""
    return F.sum(value_col).over(
        Window.partitionBy(*keys, expr("month div 12")).orderBy("month")
    )


def year_before(value_col: str, keys: Sequence[str]) -> Column:
    """Return the value from twelve calendar months earlier, or null if that month is missing."""
    return F.max(value_col).over(monthly_window(keys).rangeBetween(-12, -12))


def centred_moving_average(value_col: str, keys: Sequence[str]) -> Column:
    """Return the centred 12-month moving average of a gap-free series; null for the first and last six months."""
    window = monthly_window(keys)
    endpoint_sum = lag(value_col, 6).over(window) + lead(value_col, 6).over(window)
    return (F.sum(value_col).over(window.rowsBetween(-5, 5)) + endpoint_sum / 2) / 12


def decompose_series(
    series_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Decompose gap-free series into ``trend + season + irregular`` and add a MAD-based ``noise`` estimate.

    The trend is the centred moving average, forward- and back-filled at the ends. The seasonal component is
    the median detrended value per calendar month, which makes it robust to an outlier year, and is centred so
    that the twelve months sum to 0. It is 0 for series with fewer than twelve moving average values.
    """
    series_window = Window.partitionBy(*keys)
    smoothed_df = series_df.withColumn(
        "_centred", centred_moving_average(value_col, keys)
    )
    trend = coalesce(
        last("_centred", ignorenulls=True).over(monthly_window(keys)),
        min_by("_centred", when(isnotnull("_centred"), col("month"))).over(
            series_window
        ),
        avg(value_col).over(series_window),
    )
    raw_season = median(col(value_col) - col("_centred")).over(
        Window.partitionBy(*keys, col("month") % 12)
    )
    components_df = smoothed_df.withColumns(
        {
            "trend": trend,
            "_typical": raw_season,
            "_first_year": row_number().over(monthly_window(keys)) <= 12,
        }
    )
    season_mean = avg(when(col("_first_year"), col("_typical"))).over(series_window)
    season = when(
        count("_centred").over(series_window) >= 12, col("_typical") - season_mean
    ).otherwise(0.0)
    return (
        components_df.withColumn("season", season)
        .withColumn("irregular", col(value_col) - col("trend") - col("season"))
        .withColumn(
            "noise", median(F.abs("irregular")).over(series_window) * MAD_SCALE_FACTOR
        )
        .drop("_centred", "_typical", "_first_year")
    )
