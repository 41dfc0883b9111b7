"""Statistical disclosure control for revenue by activity, so no published value reveals what one or two businesses paid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, left, lit, nvl, when

from mirante.functions.numbers import sum_or_zero
from mirante.operators.suppression import suppress_cells
from mirante.plans.revenue.sheets import (
    WORKBOOK_KEY,
    extract_activity_lines,
    read_current_rows,
)
from mirante.sinks.publish import resolve_output_root, sink_delimited
from mirante.workspace import materialize

REPORT_KEY = [*WORKBOOK_KEY, "periodo"]

# Activity code prefix lengths for the division, group and class levels.
SUBTOTAL_DIGITS = (2, 3, 5)

HEADINGS = {
    "workbook_id": "Planilha",
    "periodo": "Data",
    "code": "Código",
    "taxpayers": "Qtd Contribuintes",
    "hidden": "Sigilo",
    "revenue": "Valor Total",
}


def suppress_confidential_revenue(
    lines_df: DataFrame, least_taxpayers: int
) -> DataFrame:
    """Roll up ``taxpayers`` and ``revenue`` per workbook and month, suppressing confidential amounts.

    The levels are activity, class, group, division and total. Lines without a seven-digit code are grouped into
    one activity, "other". An activity's lines may count the same taxpayers, so their maximum count is used.
    """
    has_valid_code = col("subclasse").rlike(r"\A\d{7}\z")
    dated_lines_df = lines_df.dropna(subset="periodo").withColumn(
        "code", when(has_valid_code, col("subclasse")).otherwise("other")
    )
    activities_df = dated_lines_df.groupBy(*REPORT_KEY, "code").agg(
        nvl(F.max("qtd_contribuintes"), lit(0))
        .cast("decimal(28,0)")
        .alias("taxpayers"),
        sum_or_zero("valor_total").alias("revenue"),
    )
    subtotal_codes = (
        when(col("code") != "other", left("code", lit(digits)))
        for digits in SUBTOTAL_DIGITS
    )
    ancestors = array_compact(array(lit("total"), *subtotal_codes))
    is_below_threshold = col("taxpayers") < least_taxpayers
    leaves_df = materialize(
        activities_df.withColumn("ancestors", ancestors), "activities"
    )
    cells_df = suppress_cells(
        leaves_df,
        REPORT_KEY,
        ["taxpayers", "revenue"],
        is_below_threshold,
        depth=len(SUBTOTAL_DIGITS) + 1,
    )
    masked_revenue = (
        when(~col("hidden"), col("revenue")).cast("decimal(28,2)").alias("revenue")
    )
    return cells_df.select(
        *REPORT_KEY,
        "code",
        col("taxpayers").try_cast("bigint").alias("taxpayers"),
        "hidden",
        masked_revenue,
    )


def revenue_disclosure_control(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    least_taxpayers: int = 3,
) -> DataFrame:
    """Publish revenue by activity with subtotals, suppressing amounts with fewer than ``least_taxpayers`` taxpayers.

    Secondary suppression hides the fewest additional amounts needed to prevent those from being derived within a
    workbook and month. Only the latest version of each workbook is used.
    """
    protected_df = suppress_confidential_revenue(
        extract_activity_lines(read_current_rows(spark, data_dir)), least_taxpayers
    )
    sink_delimited(
        protected_df,
        f"{resolve_output_root(spark, output_dir)}/revenue_disclosure_control",
        HEADINGS,
    )
    return protected_df
