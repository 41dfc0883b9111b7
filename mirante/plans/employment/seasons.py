"""Seasonal patterns in hiring and in the job balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mirante.functions.months import from_month_index
from mirante.operators.series import (
    centred_moving_average,
    decompose_series,
    fill_missing_months,
)
from mirante.plans.activities.tourism import with_tourism_group
from mirante.plans.employment.ledger import read_ledger
from mirante.plans.employment.measures import (
    net_balance,
    filter_valid_months,
    filter_reported_hirings,
)
from mirante.sinks.publish import resolve_output_root, sink_delimited
from mirante.sources.tables import read_table
from mirante.workspace import materialize

# A month is flagged as a shock if its absolute irregular component exceeds this multiple of the series' noise.
# Noise is floored at one job so that near-constant series are not flagged for tiny changes.
ANOMALY_THRESHOLD_DEVIATIONS = 4


def tourism_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ratio of hirings to their centred 12-month trend, per tourism group and calendar month."""
    hirings = filter_valid_months(filter_reported_hirings(read_ledger(spark, data_dir)))
    tourism_hirings = with_tourism_group(
        hirings, read_table(spark, data_dir, "tourism_activities"), "inner"
    )
    return (
        fill_missing_months(
            tourism_hirings.groupBy("atividade", "month").count(),
            ["atividade"],
            "count",
        )
        .withColumn("trend", centred_moving_average("count", ["atividade"]))
        .where("trend > 0")
        .groupBy("atividade", expr("month % 12 + 1 AS month_of_year"))
        .agg(expr("int(count(*)) AS year_count"), expr("avg(count / trend) AS factor"))
    )


def seasonally_adjusted_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the seasonal decomposition of the monthly balance for every municipality and every tourism group.

    ``scope`` identifies which of the two a row describes. ``saldo`` equals ``trend + season + irregular``, and
    ``adjusted`` is ``saldo`` minus the seasonal component, which allows month-over-month comparison.
    """
    ledger = filter_valid_months(read_ledger(spark, data_dir))
    tagged_ledger = with_tourism_group(
        ledger, read_table(spark, data_dir, "tourism_activities")
    )
    base_balances = tagged_ledger.groupBy("municipio", "atividade", "month").agg(
        net_balance().alias("saldo")
    )
    series_keys = ["municipio", "atividade"]
    monthly_balances = (
        base_balances.groupingSets(
            [("municipio", "month"), ("atividade", "month")], *series_keys, "month"
        )
        .agg(F.sum("saldo").alias("saldo"))
        .dropna(how="all", subset=series_keys)
    )
    components = decompose_series(
        fill_missing_months(monthly_balances, series_keys, "saldo"),
        series_keys,
        "saldo",
    ).select(
        expr("if(municipio IS NULL, 'tourism_group', 'town') AS scope"),
        *series_keys,
        from_month_index(col("month")).alias("competenciamov"),
        "saldo",
        "trend",
        "season",
        "irregular",
        expr("saldo - season AS adjusted"),
        expr(
            f"abs(irregular) > {ANOMALY_THRESHOLD_DEVIATIONS} * greatest(noise, 1) AS shock"
        ),
    )
    adjusted = materialize(components, "adjusted-balance")
    sink_delimited(
        adjusted,
        f"{resolve_output_root(spark, output_dir)}/seasonally_adjusted_balance",
    )
    return adjusted
