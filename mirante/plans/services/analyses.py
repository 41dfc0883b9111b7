"""Revision, gap and comparison analyses of the services time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    posexplode,
    product,
    rank,
    row_number,
    sort_array,
    to_date,
    when,
)

from mirante.functions.months import (
    to_month_index_scalar,
    from_month_index,
    to_month_index,
)
from mirante.operators.ordered import add_row_number, add_lag_column
from mirante.operators.series import monthly_window
from mirante.plans.services.index import (
    FETCH_ORDER,
    OBSERVATION_KEY,
    SERIES_KEY,
    Selection,
    read_observations,
)
from mirante.plans.services.stored import latest_figures
from mirante.workspace import materialize

COUNTRY_CODE = "1"
MONTH_ON_MONTH_VARIABLE = 11623


def read_latest_values(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Read the observations whose latest fetched value is non-null, adding a ``month`` index."""
    latest_df = latest_figures(
        read_observations(spark, data_dir, selection).drop("territorio")
    )
    return latest_df.dropna(subset="valor").select(
        *OBSERVATION_KEY, "valor", to_month_index(col("mes")).alias("month")
    )


def services_revisions(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return every fetch that changed an observation's value, with the old value, new value and difference."""
    fetches_df = materialize(
        read_observations(spark, data_dir, selection)
        .dropna(subset="valor")
        .drop("territorio"),
        "fetches",
    )
    fetch_date = to_date("fetched_at")
    lagged_df = add_lag_column(
        fetches_df, OBSERVATION_KEY, FETCH_ORDER, fetch_date, "valor", into="old_valor"
    )
    revisions_df = materialize(lagged_df.where("valor != old_valor"), "revisions")
    return add_row_number(
        revisions_df, OBSERVATION_KEY, FETCH_ORDER, fetch_date, into="revision"
    ).selectExpr(
        *OBSERVATION_KEY,
        "int(revision) AS revision_no",
        "response_id",
        "old_valor",
        "valor AS new_valor",
        "valor - old_valor AS change",
    )


def services_series_gaps(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Find each series' ranges of selected months that have no value in any response and must be refetched."""
    observed_month = when(isnotnull("valor"), to_month_index(col("mes")))
    # Sentinel months just outside the selection bound the leading and trailing gaps. collect_set deduplicates the months.
    lower_sentinel = to_month_index_scalar(selection.first_month) - 1
    upper_sentinel = to_month_index_scalar(selection.last_month) + 1
    boundaries = sort_array(
        concat(collect_set(observed_month), lit([lower_sentinel, upper_sentinel]))
    )
    return (
        read_observations(spark, data_dir, selection)
        .groupBy(*SERIES_KEY)
        .agg(boundaries.alias("fences"))
        .select("*", posexplode("fences").alias("place", "fence"))
        .selectExpr(
            *SERIES_KEY, "fence + 1 AS first", "get(fences, place + 1) - 1 AS last"
        )
        .where("first <= last")
        .select(
            *SERIES_KEY,
            from_month_index(col("first")).alias("first_month"),
            from_month_index(col("last")).alias("last_month"),
            expr("last - first + 1 AS month_count"),
        )
    )


def services_state_vs_national(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compare each state's latest values with the national values and rank the states."""
    comparison_window = Window.partitionBy("variavel_codigo", "tipo_codigo", "mes")
    is_national = col("territorio_codigo") == COUNTRY_CODE
    return (
        read_latest_values(spark, data_dir, selection)
        .withColumn(
            "national", F.max(when(is_national, col("valor"))).over(comparison_window)
        )
        .where(~is_national)
        .select(
            *OBSERVATION_KEY,
            "valor",
            "national",
            expr("valor - national AS gap"),
            rank().over(comparison_window.orderBy(desc("valor"))).alias("place"),
            count("*").over(comparison_window).cast("int").alias("states"),
        )
    )


def services_chained_index(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compound month-on-month rates into index levels, with each level's ratio to the running peak.

    Each chain starts from a base of 100 and ends at the first month without a valid rate.
    """
    series_key = ["territorio_codigo", "tipo_codigo"]
    chain_window = monthly_window([*series_key, "chain"])
    return (
        read_latest_values(spark, data_dir, selection)
        .where(
            (col("variavel_codigo") == MONTH_ON_MONTH_VARIABLE) & (col("valor") > -100)
        )
        .withColumn(
            "chain", col("month") - row_number().over(monthly_window(series_key))
        )
        .withColumn(
            "index_level",
            100 * product(expr("1 + double(valor) / 100")).over(chain_window),
        )
        .select(
            *series_key,
            "mes",
            F.min("mes").over(chain_window).alias("chain_start"),
            "index_level",
            (
                col("index_level")
                / greatest(F.max("index_level").over(chain_window), lit(100.0))
            ).alias("share_of_peak"),
        )
    )
