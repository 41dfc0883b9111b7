"""Data profiling and volume checks on the employment feeds, used to detect upstream changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    nullifzero,
    when,
)

from mirante.functions.months import is_valid_month, from_month_index, to_month_index
from mirante.functions.numbers import parse_money
from mirante.operators.series import monthly_window, fill_missing_months
from mirante.operators.statistics import value_counts
from mirante.plans.employment.codebooks import CODEBOOKS, FEEDS, STATES
from mirante.plans.employment.ledger import read_movements, tag_feeds
from mirante.sources.tables import MOVEMENT_COLUMNS

# A release is anomalous if its row count is more than ANOMALY_FACTOR off the mean of the previous BASELINE_RELEASES.
ANOMALY_FACTOR = 1.5
BASELINE_RELEASES = 6


def movement_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column per feed: row count, null count, exact distinct count and most frequent value."""
    counts = value_counts(
        tag_feeds(read_movements(spark, data_dir)), ["tipo"], list(MOVEMENT_COLUMNS)
    )
    return counts.groupBy("tipo", "column_name").agg(
        F.sum("count").alias("row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        count("value").alias("distinct_count"),
        expr(
            "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
        ),
        expr("max(if(value IS NULL, 0, count)) AS top_count"),
    )


def distinct_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct raw strings for each parsed wage. Unparseable values are grouped under null."""
    raw_wage_counts = (
        tag_feeds(read_movements(spark, data_dir))
        .groupBy(col("salario").alias("text"))
        .count()
    )
    return raw_wage_counts.groupBy(parse_money("text").alias("salario")).agg(
        F.sum("count").alias("movements"), count("text").alias("spellings")
    )


def unknown_movement_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes missing from the codebooks, with their row counts and first and last release months.

    These have no label in the labelled ledger. A code first seen in a recent release is probably a new official code.
    """
    codebooks = {"uf": STATES, **CODEBOOKS}
    known_codes = lit(
        [f"{name}={code}" for name, labels in codebooks.items() for code in labels]
    )
    release_month = when(is_valid_month(col("competenciadec")), col("competenciadec"))
    return (
        value_counts(
            tag_feeds(read_movements(spark, data_dir)),
            ["competenciadec"],
            list(codebooks),
        )
        .where(~array_contains(known_codes, concat("column_name", lit("="), "value")))
        .groupBy("column_name", col("value").cast("int").alias("code"))
        .agg(
            F.sum("count").alias("movements"),
            F.min(release_month).alias("first_release"),
            F.max(release_month).alias("last_release"),
        )
    )


def employment_release_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and release month, flagging missing releases and unusually low or high volumes.

    A missing or duplicated file raises no error elsewhere; it silently skews the balances.
    """
    release_month = col("competenciadec")
    valid_rows = tag_feeds(read_movements(spark, data_dir)).where(
        is_valid_month(release_month)
    )
    monthly_counts = valid_rows.groupBy(
        "tipo", to_month_index(release_month).alias("month")
    ).agg(count("*").alias("movements"))
    zero_counts = monthly_counts.select(explode(lit(list(FEEDS))), "month", lit(0))
    status = expr(f"""
        CASE WHEN movements = 0 THEN 'missing'
             WHEN movements * {ANOMALY_FACTOR}D < usual THEN 'low'
             WHEN movements > usual * {ANOMALY_FACTOR}D THEN 'high'
             ELSE 'ok' END
    """)
    return (
        fill_missing_months(monthly_counts.union(zero_counts), ["tipo"], "movements")
        .withColumn(
            "usual",
            avg(nullifzero("movements")).over(
                monthly_window(["tipo"]).rowsBetween(-BASELINE_RELEASES, -1)
            ),
        )
        .select(
            "tipo",
            from_month_index(col("month")).alias("competenciadec"),
            "movements",
            "usual",
            status.alias("status"),
        )
    )
