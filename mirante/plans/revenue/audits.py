"""Audit views and reconciliation checks on the raw revenue sheets, including their total rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, max_by, transform, when

from mirante.functions.months import is_month_text
from mirante.functions.numbers import parse_money, sum_or_zero
from mirante.operators.ordered import get_block_id, add_row_number
from mirante.operators.reshape import (
    cell,
    null_safe_not_in,
    unpivot_periods,
    with_headings,
)
from mirante.plans.revenue.sheets import (
    BY_ACTIVITY,
    BY_TAX,
    BY_TOWN,
    CODE_HEADING,
    SALES_TAX,
    TOTAL_LABEL,
    WORKBOOK_KEY,
    extract_activity_lines,
    is_detail,
    join_workbooks,
    read_sheet_rows,
    select_sheet,
)


def _filter_crosstab_sheets(rows_df: DataFrame) -> DataFrame:
    return rows_df.where(col("sheet").isin(BY_TOWN, BY_TAX))


def report_lines_renumbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail lines after each activity report's first header row, numbered consecutively from 0."""
    report_df = select_sheet(read_sheet_rows(spark, data_dir), BY_ACTIVITY)
    first_headers_df = (
        report_df.where(cell(1) == CODE_HEADING)
        .groupBy(*WORKBOOK_KEY)
        .agg(F.min("row_no").alias("heading_row"))
    )
    details_df = report_df.where(is_detail()).select(
        *WORKBOOK_KEY, "row_no", cell(1).alias("codigo"), cell(2).alias("descricao")
    )
    after_header_df = join_workbooks(details_df, first_headers_df).where(
        "row_no > heading_row"
    )
    numbered_df = add_row_number(
        after_header_df, WORKBOOK_KEY, ["row_no"], get_block_id("row_no"), into="line"
    )
    return numbered_df.selectExpr(
        *WORKBOOK_KEY, "line - 1 AS line_index", "row_no", "codigo", "descricao"
    )


def revenue_filled_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly municipality revenue both zero-filled (for sums) and forward-filled (for charts).

    All months of a line are in a single sheet row, so the forward fill needs no window function.
    """
    sheet_df = select_sheet(read_sheet_rows(spark, data_dir), BY_TOWN)
    lines_df = with_headings(sheet_df, WORKBOOK_KEY).where(
        null_safe_not_in(cell(1), TOTAL_LABEL)
    )
    amounts = transform(
        "headings",
        lambda header, index: when(
            (index > 0) & (header != TOTAL_LABEL), parse_money(get("cells", index))
        ),
    )
    monthly_df = unpivot_periods(
        lines_df.withColumn("amounts", amounts), "ano_mes", TOTAL_LABEL
    )
    amount = expr("amounts[col_no - 1]")
    last_non_null = expr("try_element_at(array_compact(slice(amounts, 1, col_no)), -1)")
    return monthly_df.select(
        *WORKBOOK_KEY,
        "row_no",
        "col_no",
        cell(1).alias("municipio"),
        "ano_mes",
        coalesce(amount, lit(0)).alias("valor_or_zero"),
        coalesce(amount, last_non_null).alias("valor_carried"),
    )


def revenue_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's reported total in the municipality and tax sheets with the sum of the detail lines."""
    sheet_key = [*WORKBOOK_KEY, "sheet"]
    # Keep the header row so that a sheet with no detail lines still reports its months.
    rows_df = with_headings(
        _filter_crosstab_sheets(read_sheet_rows(spark, data_dir)),
        sheet_key,
        first_row=1,
    )
    is_data_row = col("row_no") > 1
    is_total = cell(1).eqNullSafe(TOTAL_LABEL)
    amount = parse_money("cell")
    grouped_by_period = unpivot_periods(rows_df, "ano_mes", TOTAL_LABEL).groupBy(
        *sheet_key, "col_no", "ano_mes"
    )
    totals_df = grouped_by_period.agg(
        sum_or_zero(when(is_data_row & ~is_total, amount)).alias("computed"),
        max_by(
            when(is_total, amount), when(is_data_row & is_total, col("row_no"))
        ).alias("printed"),
    )
    status = expr(
        "CASE WHEN printed IS NULL THEN 'no_total' WHEN printed = computed THEN 'ok' ELSE 'differs' END"
    )
    return totals_df.withColumn("status", status)


def revenue_cross_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook's monthly revenue matches across its activity, municipality and tax sheets."""
    rows_df = read_sheet_rows(spark, data_dir)
    is_included = when(
        col("sheet") == BY_TOWN, null_safe_not_in(cell(1), TOTAL_LABEL)
    ).otherwise(cell(1) == SALES_TAX)
    cells_df = unpivot_periods(
        with_headings(_filter_crosstab_sheets(rows_df), [*WORKBOOK_KEY, "sheet"]).where(
            is_included
        ),
        "periodo",
        TOTAL_LABEL,
    )
    amounts_df = cells_df.select(
        *WORKBOOK_KEY, "periodo", "sheet", parse_money("cell").alias("amount")
    ).union(
        extract_activity_lines(rows_df).select(
            *WORKBOOK_KEY, "periodo", lit(BY_ACTIVITY), "valor_total"
        )
    )
    sheet_by_column = {"by_activity": BY_ACTIVITY, "by_town": BY_TOWN, "by_tax": BY_TAX}
    return (
        amounts_df.where(is_month_text("periodo"))
        .groupBy(*WORKBOOK_KEY, col("periodo").try_cast("int").alias("ano_mes"))
        .agg(
            *(
                expr(f"sum(amount) FILTER (WHERE sheet = '{sheet}') AS {name}")
                for name, sheet in sheet_by_column.items()
            )
        )
        .dropna(how="all", subset=list(sheet_by_column))
        .withColumn(
            "agrees", expr("nvl(by_activity = by_town AND by_town = by_tax, false)")
        )
    )
