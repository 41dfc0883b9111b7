"""Net job balances for the dashboard. Each query scans the ledger once and shuffles only partial aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mirante.functions.codes import bin_values, pad_code
from mirante.functions.months import from_month_index
from mirante.functions.numbers import sum_columns, to_number
from mirante.operators.lookups import lookup
from mirante.operators.series import (
    monthly_window,
    fill_missing_months,
    year_before,
    year_to_date,
)
from mirante.plans.activities.hierarchy import LEVELS, activity_hierarchy
from mirante.plans.activities.tourism import with_tourism_group
from mirante.plans.employment.codebooks import (
    AGE_BAND_NUMBERS,
    AGE_EDGES,
    CANCELLED,
    LATE,
    ON_TIME,
)
from mirante.plans.employment.ledger import read_ledger
from mirante.plans.employment.measures import (
    net_balance,
    filter_valid_months,
    is_hiring,
    is_separation,
    net_count,
    with_region,
    with_release_lag,
)
from mirante.sources.tables import read_table


def net_jobs_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hirings, separations and net balance by tourism region and month, all net of cancellations.

    Null regions and invalid months keep their own rows, so totals reconcile with the full ledger.
    """
    ledger_with_region = with_region(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "municipalities")
    )
    return ledger_with_region.groupBy("regiao_turistica", "competenciamov").agg(
        net_count(is_hiring()).alias("admissoes"),
        net_count(is_separation()).alias("desligamentos"),
        net_balance().alias("saldo"),
    )


def tourism_jobs_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hirings and net balance by tourism group, municipality and month."""
    ledger = read_ledger(spark, data_dir)
    tourism = with_tourism_group(
        ledger, read_table(spark, data_dir, "tourism_activities"), "inner"
    )
    return tourism.groupBy("atividade", "municipio", "competenciamov").agg(
        net_count(is_hiring()).alias("admissoes"), net_balance().alias("saldo")
    )


def workforce_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movements and balance by state, sex, education level and age band, with all subtotals.

    ``summed_over`` is the grouping ID: one bit per dimension, with state as the most significant. It distinguishes
    subtotals from null values. Pre-aggregating before the cube avoids expanding every ledger row sixteen times.
    """
    dimensions = ("uf", "sexo", "graudeinstrucao", "age_band")
    pre_aggregated = (
        read_ledger(spark, data_dir)
        .withColumn("age", to_number("idade"))
        .withColumn("age_band", bin_values(col("age"), AGE_EDGES, AGE_BAND_NUMBERS))
        .groupBy(*dimensions)
        .agg(net_count().alias("movements"), net_balance().alias("saldo"))
    )
    grouping_id = F.grouping_id().cast("int").alias("summed_over")
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id, *sum_columns("movements", "saldo")
    )
    return cube.select("summed_over", *dimensions, "movements", "saldo")


def activity_tree_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly movements and balance to each activity hierarchy level. Unknown activities get a null code."""
    subclass_totals = (
        filter_valid_months(read_ledger(spark, data_dir))
        .groupBy("ano", pad_code("subclasse").alias("activity"))
        .agg(net_count().alias("movements"), net_balance().alias("saldo"))
    )
    hierarchy = activity_hierarchy(spark, data_dir).select(
        col("subclasse").alias("activity"), *LEVELS
    )
    levels = lookup(subclass_totals, hierarchy, "activity").unpivot(
        ["ano", "movements", "saldo"], list(LEVELS), "level", "code"
    )
    return levels.groupBy("ano", "level", "code").agg(
        *sum_columns("movements", "saldo")
    )


def cumulative_job_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly balances per municipality, with running, YTD, rolling 12-month and prior-year values."""
    keys = ["municipio"]
    valid_movements = filter_valid_months(read_ledger(spark, data_dir)).dropna(
        subset=keys
    )
    monthly = valid_movements.groupBy(*keys, "month").agg(net_balance().alias("saldo"))
    return fill_missing_months(monthly, keys, "saldo").select(
        *keys,
        from_month_index(col("month")).alias("competenciamov"),
        "saldo",
        F.sum("saldo").over(monthly_window(keys)).alias("running"),
        year_to_date("saldo", keys).alias("year_to_date"),
        F.sum("saldo").over(monthly_window(keys).rowsBetween(-11, 0)).alias("last_12"),
        year_before("saldo", keys).alias("year_before"),
    )


def balance_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's contribution by state, month and feed, and the cumulative balance as of that release."""
    feeds = {"on_time": ON_TIME, "late": LATE, "cancelled": CANCELLED}
    releases = (
        with_release_lag(read_ledger(spark, data_dir))
        .groupBy("uf", "competenciamov", "competenciadec", "lag_months")
        .agg(
            *(
                net_balance(col("tipo") == feed).alias(name)
                for name, feed in feeds.items()
            )
        )
    )
    cumulative_window = Window.partitionBy("uf", "competenciamov").orderBy(
        "competenciadec"
    )
    return releases.withColumn(
        "published", F.sum(expr("on_time + late + cancelled")).over(cumulative_window)
    )
