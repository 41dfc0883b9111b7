"""Revenue analyses across all tax offices. Only the latest version of each workbook is used, to avoid double counting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    row_number,
    struct,
    substring,
    when,
)

from mirante.functions.codes import pad_code
from mirante.functions.months import is_month_text, to_month_index, extract_year
from mirante.functions.numbers import safe_divide, sum_or_zero
from mirante.operators.lookups import lookup
from mirante.operators.matrices import fit_margins
from mirante.operators.series import year_before, year_to_date
from mirante.operators.tasks import run_concurrently
from mirante.plans.activities.tourism import with_tourism_group
from mirante.plans.employment.ledger import read_ledger
from mirante.plans.revenue.sheets import (
    extract_activity_lines,
    read_current_rows,
    town_revenue,
)
from mirante.sources.tables import read_table
from mirante.workspace import materialize


def _read_monthly_town_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    revenue_df = town_revenue(
        read_current_rows(spark, data_dir),
        read_table(spark, data_dir, "municipalities"),
    )
    return revenue_df.where(is_month_text("ano_mes")).withColumn(
        "ano_mes", col("ano_mes").try_cast("int")
    )


def tourism_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, taxpayers and revenue share per tourism group. The null group holds all other activities."""
    lines_df = extract_activity_lines(read_current_rows(spark, data_dir)).dropna(
        subset="periodo"
    )
    group_totals_df = (
        with_tourism_group(lines_df, read_table(spark, data_dir, "tourism_activities"))
        .groupBy("periodo", "atividade")
        .agg(
            sum_or_zero("valor_total").alias("revenue"),
            sum_or_zero("qtd_contribuintes").alias("taxpayers"),
        )
    )
    return group_totals_df.withColumn(
        "share",
        safe_divide("revenue", F.sum("revenue").over(Window.partitionBy("periodo"))),
    )


def regional_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per tourism region, with its year-to-date total and year-over-year growth."""
    region_key = ["regiao_turistica"]
    return (
        _read_monthly_town_revenue(spark, data_dir)
        .groupBy(*region_key, "ano_mes")
        .agg(sum_or_zero("valor").alias("revenue"))
        .withColumn("month", to_month_index(col("ano_mes")))
        .withColumns(
            {
                "year_to_date": year_to_date("revenue", region_key),
                "year_before": year_before("revenue", region_key),
            }
        )
        .withColumn(
            "growth",
            when(
                col("year_before") > 0,
                safe_divide(expr("revenue - year_before"), "year_before"),
            ),
        )
        .drop("month")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the matched municipalities by annual revenue, with their share and cumulative share of the total."""
    rank_window = Window.partitionBy("ano").orderBy(desc("revenue"), "codibge")
    annual_total = F.sum("revenue").over(Window.partitionBy("ano"))
    return (
        _read_monthly_town_revenue(spark, data_dir)
        .dropna(subset="codibge")
        .groupBy(extract_year(col("ano_mes")).alias("ano"), "codibge")
        .agg(F.sum("valor").alias("revenue"))
        .where("revenue > 0")
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "share": safe_divide("revenue", annual_total),
                "cumulative_share": safe_divide(
                    F.sum("revenue").over(rank_window), annual_total
                ),
            }
        )
    )


def _compute_margin_targets(
    df: DataFrame, key: Column | str, amount_col: str, axis: str
) -> DataFrame:
    totals_df = (
        df.groupBy(key)
        .agg(F.sum(amount_col).cast("double"))
        .toDF(axis, f"{axis}_target")
    )
    return materialize(
        totals_df.where(f"{axis} IS NOT NULL AND {axis}_target > 0"), "targets"
    )


def revenue_town_activity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per municipality and activity division from the two marginal totals in the workbooks.

    Uses iterative proportional fitting, seeded with job movement counts (plus one) as a proxy for where each
    division is active. The result size is bounded by the municipality and division code lists.
    """
    rows_df = read_current_rows(spark, data_dir)
    municipalities_df = read_table(spark, data_dir, "municipalities")
    division = substring(pad_code("subclasse"), 1, 2)
    code_lookup_df = municipalities_df.selectExpr("cdibge6d AS municipio", "codibge")
    movements_df = (
        lookup(read_ledger(spark, data_dir), code_lookup_df, "municipio", "inner")
        .groupBy("codibge", division)
        .count()
    )
    town_targets_df, division_targets_df, counts_df = run_concurrently(
        spark,
        lambda: _compute_margin_targets(
            town_revenue(rows_df, municipalities_df), "codibge", "valor", "row"
        ),
        lambda: _compute_margin_targets(
            extract_activity_lines(rows_df), division, "valor_total", "column"
        ),
        lambda: materialize(
            movements_df.toDF("row", "column", "count"), "town-divisions"
        ),
    )
    scale = (
        town_targets_df.agg(F.sum("row_target")).scalar()
        / division_targets_df.agg(F.sum("column_target")).scalar()
    )
    divisions = division_targets_df.agg(
        collect_list(struct("column", "column_target"))
    ).scalar()
    seed_matrix_df = (
        town_targets_df.withColumn("divisions", divisions)
        .select("row", "row_target", inline("divisions"))
        .join(counts_df, ["row", "column"], "left")
        .withColumns(
            {
                "weight": expr("1 + nvl(count, 0)"),
                "column_target": col("column_target") * scale,
            }
        )
    )
    return fit_margins(seed_matrix_df).selectExpr(
        "row AS codibge", "column AS divisao", "weight", "fitted AS revenue"
    )
