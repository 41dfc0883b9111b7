"""Metrics that combine multiple sources. Each source is aggregated before it is joined to another."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    sequence,
    when,
)

from mirante.functions.codes import pad_code
from mirante.functions.numbers import parse_decimal_comma
from mirante.operators.lookups import lookup
from mirante.operators.statistics import value_counts
from mirante.plans.activities.tourism import with_tourism_group
from mirante.plans.employment.ledger import read_ledger
from mirante.plans.employment.measures import net_balance, filter_valid_months
from mirante.plans.providers.registry import join_municipalities, read_providers
from mirante.plans.revenue.sheets import read_current_rows, town_revenue
from mirante.plans.services.analyses import read_latest_values
from mirante.plans.services.index import Selection
from mirante.plans.wellbeing.indicators import read_indicators
from mirante.sources.tables import read_table
from mirante.workspace import materialize

# Year-over-year change in the volume of tourism services.
TOURISM_GROWTH = Selection(variables=(11624,), index_types=(56728,))
MAX_LEAD_MONTHS = 3

# Maps each lookup name to its reference table and key column.
CODE_LISTS = {
    "town": ("municipalities", "cdibge6d"),
    "occupation": ("occupations", "codigo"),
    "movement_type": ("movement_types", "codigo"),
    "activity": ("activity_subclasses", "subclasse"),
    "wellbeing_town": ("municipalities", "codibge"),
}


def municipality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's net job balance, current provider count, tax revenue and latest well-being score."""
    municipalities_df = read_table(spark, data_dir, "municipalities")
    job_balances_df = (
        with_tourism_group(
            read_ledger(spark, data_dir),
            read_table(spark, data_dir, "tourism_activities"),
        )
        .groupBy(col("municipio").alias("cdibge6d"))
        .agg(
            net_balance().alias("saldo"),
            net_balance(isnotnull("atividade")).alias("tourism_saldo"),
        )
    )
    registry_df = read_providers(spark, data_dir)
    latest_edition_df = registry_df.where(
        col("edition") == registry_df.agg(F.max("edition")).scalar()
    )
    provider_counts_df = (
        join_municipalities(latest_edition_df, municipalities_df)
        .groupBy("codibge")
        .agg(count("*").alias("providers"))
    )
    taxes_df = town_revenue(read_current_rows(spark, data_dir), municipalities_df)
    revenue_df = taxes_df.groupBy("codibge").agg(F.sum("valor").alias("revenue"))
    wellbeing_df = (
        read_indicators(spark, data_dir)
        .groupBy("codibge", "ano")
        .agg(avg(parse_decimal_comma("valor")).alias("score"))
        .dropna(subset="score")
        .groupBy("codibge")
        .agg(max_by("score", "ano").alias("wellbeing"))
    )

    scorecard_df = municipalities_df.join(job_balances_df, "cdibge6d", "left")
    for metric_df in (provider_counts_df, revenue_df, wellbeing_df):
        scorecard_df = scorecard_df.join(metric_df, "codibge", "left")
    total_exprs = (
        f"nvl({name}, 0) AS {name}"
        for name in ("saldo", "tourism_saldo", "providers", "revenue")
    )
    return scorecard_df.selectExpr(
        "codibge", "nome_mun", "regiao_turistica", *total_exprs, "wellbeing"
    )


def jobs_services_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate tourism services growth with the net tourism job balance 0 to 3 months later, per state."""
    ledger_df = filter_valid_months(read_ledger(spark, data_dir))
    tourism_df = with_tourism_group(
        ledger_df, read_table(spark, data_dir, "tourism_activities"), "inner"
    )
    balances_df = tourism_df.groupBy("uf", "month").agg(net_balance().alias("saldo"))
    lagged_growth_df = (
        read_latest_values(spark, data_dir, TOURISM_GROWTH)
        .withColumn("lag_months", explode(sequence(lit(0), lit(MAX_LEAD_MONTHS))))
        .withColumn("month", col("month") + col("lag_months"))
    )
    can_correlate = expr(
        "count(*) >= 3 AND min(valor) < max(valor) AND min(saldo) < max(saldo)"
    )
    pearson = expr(
        "try_divide(covar_pop(valor, saldo), stddev_pop(valor) * stddev_pop(saldo))"
    )
    return (
        balances_df.withColumn("territorio_codigo", col("uf").cast("string"))
        .join(lagged_growth_df, ["territorio_codigo", "month"])
        .groupBy("uf", "lag_months")
        .agg(
            count("*").alias("pairs"), when(can_correlate, pearson).alias("correlation")
        )
    )


def lookup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys missing from the reference tables, including null, with the count and share of unmatched rows."""
    ledger_df = read_ledger(spark, data_dir)
    ledger_keys_df = ledger_df.select(
        "municipio", "cbo2002ocupacao", "tipomovimentacao", pad_code("subclasse")
    )
    source_dfs = (
        ledger_keys_df.toDF("town", "occupation", "movement_type", "activity"),
        read_indicators(spark, data_dir).selectExpr("codibge AS wellbeing_town"),
    )
    counts_df = reduce(
        DataFrame.union, (value_counts(df, [], df.columns) for df in source_dfs)
    )
    key_counts_df = materialize(
        counts_df.toDF("lookup", "lost_key", "lost_rows"), "used-keys"
    )
    reference_dfs = (
        read_table(spark, data_dir, table).selectExpr(
            f"'{name}' AS lookup", f"string({column}) AS lost_key"
        )
        for name, (table, column) in CODE_LISTS.items()
    )
    unmatched_df = lookup(
        key_counts_df,
        reduce(DataFrame.union, reference_dfs),
        ["lookup", "lost_key"],
        "anti",
    )
    totals_df = key_counts_df.groupBy("lookup").agg(
        F.sum("lost_rows").alias("all_rows")
    )
    return lookup(unmatched_df, totals_df, "lookup").selectExpr(
        "lookup", "lost_key", "lost_rows", "lost_rows / all_rows AS share"
    )
