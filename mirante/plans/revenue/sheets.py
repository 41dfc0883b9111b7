"""Transformations that parse the raw rows of the three revenue sheets into tidy records.

Sheet rows have a ``workbook_id`` of any sortable type, a ``sheet`` name, a ``row_no`` and a ``cells`` array.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, when

from mirante.functions.codes import pad_code
from mirante.functions.months import is_month_text
from mirante.functions.numbers import parse_money
from mirante.functions.text import replace_whole_value
from mirante.operators.lookups import (
    join_group_records,
    lookup,
    lookup_by_normalized_name,
)
from mirante.operators.ordered import get_block_id, keep_last
from mirante.operators.reshape import (
    cell,
    null_safe_not_in,
    flatten_banded_report,
    unpivot_periods,
    with_headings,
)
from mirante.plans.activities.hierarchy import flatten_activities
from mirante.sources.tables import read_table
from mirante.workspace import materialize

BY_ACTIVITY, BY_TOWN, BY_TAX = SHEETS = ("CNAE", "Município", "Receita")
WORKBOOK_KEY = ["workbook_id"]

# The label for totals, the activity report's first column header, and the tax shared with municipalities.
TOTAL_LABEL = "Soma:"
CODE_HEADING = "Subclasse Atual - Código"
SALES_TAX = "ICMS"

# Maps municipality names in the sheets to their names in the lookup table, where they differ.
TOWN_ALIASES = {"BOM JESUS": "BOM JESUS DE GOIAS"}

# Row labels in the municipality sheet that refer to other states.
OTHER_STATES = (
    "DISTRITO FEDERAL",
    "ESTADO DA BAHIA",
    "ESTADO DA PARAIBA",
    "ESTADO DE ALAGOAS",
    "ESTADO DE MINAS GERAIS",
    "ESTADO DE PERNAMBUCO",
    "ESTADO DE SAO PAULO",
    "ESTADO DE SERGIPE",
    "ESTADO DO CEARA",
    "ESTADO DO ESPIRITO SANTO",
    "ESTADO DO MATO GROSSO",
    "ESTADO DO MATO GROSSO DO SUL",
    "ESTADO DO PARANA",
    "ESTADO DO PIAUI",
    "ESTADO DO RIO DE JANEIRO",
    "ESTADO DO RIO GRANDE DO NORTE",
)


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_sheet_rows")


def select_sheet(rows_df: DataFrame, sheet_name: str) -> DataFrame:
    return rows_df.where(col("sheet") == sheet_name).select(
        *WORKBOOK_KEY, "row_no", "cells"
    )


def get_latest_versions(rows_df: DataFrame) -> DataFrame:
    """Return the ``received_at`` and ``workbook_id`` of the latest version of each ``file_name``."""
    versions_df = rows_df.select("file_name", "received_at", "workbook_id").distinct()
    return keep_last(versions_df, ["file_name"], ["received_at", "workbook_id"])


def join_workbooks(rows_df: DataFrame, workbooks_df: DataFrame) -> DataFrame:
    """Keep the rows of the given workbooks and add the other columns of ``workbooks_df``."""
    return join_group_records(
        rows_df, workbooks_df, WORKBOOK_KEY, get_block_id("row_no")
    )


def read_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet rows, excluding superseded workbook versions."""
    rows_df = read_sheet_rows(spark, data_dir)
    return join_workbooks(
        rows_df,
        materialize(
            get_latest_versions(rows_df).select(*WORKBOOK_KEY).distinct(),
            "current-workbooks",
        ),
    )


def is_detail() -> Column:
    """Return whether an activity report row is a detail line rather than a month marker, header, total or blank."""
    return (cell(2) != TOTAL_LABEL) & null_safe_not_in(cell(1), CODE_HEADING)


def extract_activity_lines(rows_df: DataFrame) -> DataFrame:
    """Extract the activity report's detail lines, forward-filling the month from the preceding marker row.

    A code that lost its leading zero can look like a month, so a marker row must also have no description.
    """
    month_marker = when(is_month_text(cell(1)) & isnull(cell(2)), cell(1))
    return flatten_banded_report(
        select_sheet(rows_df, BY_ACTIVITY),
        WORKBOOK_KEY,
        month_marker,
        is_detail(),
        into="periodo",
    ).select(
        *WORKBOOK_KEY,
        "row_no",
        pad_code(cell(1)).alias("subclasse"),
        cell(2).alias("descricao"),
        parse_money(cell(3)).alias("valor_total"),
        when(cell(4).rlike(r"^\d{1,18}\z"), cell(4).try_cast("bigint")).alias(
            "qtd_contribuintes"
        ),
        "periodo",
    )


def get_activity_sections(outline_df: DataFrame) -> DataFrame:
    """Map each ``subclasse`` to its section name, returned as ``atividade``."""
    return flatten_activities(outline_df).selectExpr(
        "subclasse", "secao_nome AS atividade"
    )


def activity_revenue(rows_df: DataFrame, sections_df: DataFrame) -> DataFrame:
    lines_df = extract_activity_lines(rows_df)
    return lookup(lines_df, sections_df, "subclasse").select(
        *lines_df.columns, "atividade"
    )


def town_revenue(rows_df: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Unpivot the municipality sheet to one row per line and month, left-joined to the lookup table by name."""
    lines_df = with_headings(select_sheet(rows_df, BY_TOWN), WORKBOOK_KEY).where(
        null_safe_not_in(cell(1), TOTAL_LABEL, *OTHER_STATES)
    )
    standardized_df = lines_df.withColumn(
        "municipio", replace_whole_value(cell(1), TOWN_ALIASES)
    )
    enriched_df = lookup_by_normalized_name(
        standardized_df, municipalities_df, "municipio", "nome_mun"
    )
    return unpivot_periods(enriched_df, "ano_mes", TOTAL_LABEL).select(
        *WORKBOOK_KEY,
        "row_no",
        "municipio",
        "ano_mes",
        parse_money("cell").alias("valor"),
        *municipalities_df.columns,
    )


def check_tax_sheets(rows_df: DataFrame) -> DataFrame:
    """Validate each workbook's tax sheet, returning its ``headings`` and any ``problem`` that prevents transposing it."""
    tax_name = when(
        (col("sheet") == BY_TAX) & (col("row_no") > 1) & (cell(1) != TOTAL_LABEL),
        cell(1),
    )
    tax_counts_df = rows_df.groupBy(*WORKBOOK_KEY).agg(
        count(tax_name).alias("lines"), count_distinct(tax_name).alias("taxes")
    )
    headers_df = (
        select_sheet(rows_df, BY_TAX)
        .where("row_no = 1")
        .select(*WORKBOOK_KEY, col("cells").alias("headings"))
    )
    periods = F.filter(
        "headings", lambda header, index: (index > 0) & (header != TOTAL_LABEL)
    )
    rejection_reason = expr("""
        CASE WHEN taxes = 0 THEN 'no tax'
             WHEN periods IS NULL OR size(periods) = 0 THEN 'no period'
             WHEN taxes < lines THEN 'repeated tax'
             WHEN size(array_distinct(periods)) < size(periods) THEN 'repeated period' END
    """)
    summary_df = tax_counts_df.join(headers_df, WORKBOOK_KEY, "left").withColumn(
        "periods", periods
    )
    return summary_df.select(
        *WORKBOOK_KEY, "headings", rejection_reason.alias("problem")
    )


def unpivot_tax_sheets(rows_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Unpivot the sheets that passed ``check_tax_sheets`` to one row per tax and month."""
    lines_df = select_sheet(rows_df, BY_TAX).where(
        (col("row_no") > 1) & (cell(1) != TOTAL_LABEL)
    )
    return unpivot_periods(
        join_workbooks(lines_df, validation_df.where("problem IS NULL")),
        "ano_mes",
        TOTAL_LABEL,
    ).select(
        *WORKBOOK_KEY,
        "row_no",
        "ano_mes",
        cell(1).alias("imposto"),
        parse_money("cell").alias("valor"),
    )
